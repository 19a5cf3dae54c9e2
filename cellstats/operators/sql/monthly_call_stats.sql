-- One event per call that counts and per zero-duration call, then counts by month, number and cell.
WITH outcomes(category, outcome) AS (
  VALUES ('Ok', 'served'), ('error_Sub', 'served'), ('error_Other', 'served'),
         ('error_Bss', 'dropped'), ('error_Nss', 'dropped'), ('error_Ext', 'dropped')
), events AS (
  SELECT event_date AS happened, msisdn, cellid, lac, outcome
  FROM (SELECT DISTINCT * FROM voice_cdr) AS record
  JOIN clear_codes ON clearcode = cause_for_termination
  JOIN outcomes USING (category)
  WHERE coalesce(mcz_duration, az_duration) > 0
    AND (rec_type BETWEEN 1 AND 3 OR (rec_type = 17 AND outcome = 'dropped'))
  UNION ALL
  SELECT call_start_time, direction_number, cell_id, a_lac, 'zero' FROM (SELECT DISTINCT * FROM zero_calls) AS attempt
)
SELECT CAST(date_trunc('month', happened) AS DATE) AS mmonth, msisdn, cellid, lac,
       count(msisdn) FILTER (WHERE outcome = 'served') AS succ_calls,
       count(msisdn) FILTER (WHERE outcome = 'dropped') AS drop_calls,
       CASE WHEN bool_or(outcome = 'zero') THEN count(msisdn) FILTER (WHERE outcome = 'zero') END AS zero_calls
FROM events WHERE happened IS NOT NULL GROUP BY mmonth, msisdn, cellid, lac
