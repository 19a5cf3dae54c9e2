-- Calls that count, with whether they had arrived six hours after their month's end; then both counts per key.
WITH outcomes(category, served) AS (
  VALUES ('Ok', 1), ('error_Sub', 1), ('error_Other', 1), ('error_Bss', 0), ('error_Nss', 0), ('error_Ext', 0)
), arrivals AS (
  SELECT record_id, min(loaded_at) AS arrived FROM voice_loads GROUP BY record_id
), calls AS (
  SELECT date_trunc('month', event_date) AS month, msisdn, cellid, lac, served, 1 - served AS dropped,
         coalesce(arrived <= date_trunc('month', event_date) + INTERVAL 1 MONTH + INTERVAL 6 HOUR, true) AS in_time
  FROM (SELECT DISTINCT * FROM voice_cdr) AS record
  JOIN clear_codes ON clearcode = cause_for_termination
  JOIN outcomes USING (category)
  LEFT JOIN arrivals USING (record_id)
  WHERE coalesce(mcz_duration, az_duration) > 0 AND msisdn IS NOT NULL
    AND (rec_type BETWEEN 1 AND 3 OR (rec_type = 17 AND served = 0))
)
SELECT CAST(month AS DATE) AS mmonth, msisdn, cellid, lac,
       CAST(coalesce(sum(served) FILTER (WHERE in_time), 0) AS BIGINT) AS old_succ_calls,
       CAST(coalesce(sum(dropped) FILTER (WHERE in_time), 0) AS BIGINT) AS old_drop_calls,
       CAST(sum(served) AS BIGINT) AS new_succ_calls, CAST(sum(dropped) AS BIGINT) AS new_drop_calls
FROM calls GROUP BY month, msisdn, cellid, lac HAVING NOT bool_and(in_time)
