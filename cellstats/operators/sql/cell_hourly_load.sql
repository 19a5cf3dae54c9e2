-- Hourly served call records, dropped calls, distinct callers and minutes per cell.
WITH v AS (SELECT DISTINCT ON (record_id) * FROM voice_cdr WHERE rec_type IN (1, 2, 3) AND event_date IS NOT NULL)
SELECT date_trunc('hour', v.event_date) AS hour, v.lac, v.cellid, count(*) AS calls,
  count(*) FILTER (WHERE c.category IN ('error_Bss', 'error_Nss', 'error_Ext')) AS dropped_calls,
  count(DISTINCT v.msisdn) AS callers, sum(coalesce(v.mcz_duration, v.az_duration, 0)) / 60.0 AS minutes
FROM v LEFT JOIN clear_codes c ON c.clearcode = v.cause_for_termination
GROUP BY 1, 2, 3
