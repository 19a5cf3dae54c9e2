-- Each complaint's calls and alarms found by looking through its site's week.
WITH c AS (SELECT inquiry_id, registration_date AS upto, registration_date - INTERVAL 7 DAY AS since, site_id_agr AS site_id
           FROM ({assign_best_site})),
listing AS (SELECT DISTINCT lac, cell_id, site_id FROM cell_sites),
call AS (
  SELECT site_id, event_date, category IN ('error_Bss', 'error_Nss', 'error_Ext') AS dropped
  FROM (SELECT DISTINCT * FROM voice_cdr) v
  JOIN clear_codes ON clearcode = cause_for_termination
  JOIN listing l ON l.lac = v.lac AND l.cell_id = v.cellid
  WHERE coalesce(mcz_duration, az_duration) > 0
    AND ((category IN ('Ok', 'error_Sub', 'error_Other') AND rec_type IN (1, 2, 3))
         OR (category IN ('error_Bss', 'error_Nss', 'error_Ext') AND rec_type IN (1, 2, 3, 17)))
), served AS (
  SELECT inquiry_id, count(*) FILTER (WHERE NOT dropped) AS succ_calls, count(*) FILTER (WHERE dropped) AS drop_calls
  FROM c JOIN call ON call.site_id = c.site_id AND event_date >= since AND event_date < upto GROUP BY inquiry_id
), alarmed AS (
  SELECT inquiry_id, count(DISTINCT alarm_id) AS alarms
  FROM c JOIN site_alarms a ON a.site_id = c.site_id AND alarm_time_start < upto
    AND coalesce(alarm_time_stop, prdv_time_stop_webmap) >= greatest(since, alarm_time_start) GROUP BY inquiry_id
), problem AS (SELECT site_id, min(problem_index) AS problem_index FROM cell_sites GROUP BY site_id)
SELECT c.inquiry_id, upto AS registration_date, c.site_id, coalesce(succ_calls, 0) AS succ_calls,
       coalesce(drop_calls, 0) AS drop_calls, drop_calls / nullif(drop_calls + succ_calls, 0) AS drop_rate,
       coalesce(alarms, 0) AS alarms, coalesce(problem_desc_short, '-') AS problem_desc_short
FROM c LEFT JOIN served USING (inquiry_id) LEFT JOIN alarmed USING (inquiry_id)
LEFT JOIN problem p ON p.site_id = c.site_id LEFT JOIN problem_dict d ON d.problem_index = coalesce(p.problem_index, 0)
