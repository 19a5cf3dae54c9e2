-- Per report slot of the task log: flag of distinct DONE feeds, state and loaded feeds.
WITH r AS (SELECT * FROM task_log WHERE report_name = 'cell_activity'),
ok AS (SELECT DISTINCT report_time, feed FROM r WHERE status = 'DONE' AND feed IN ('data', 'location', 'voice'))
SELECT s.report_time,
  CAST(coalesce(sum(CASE ok.feed WHEN 'data' THEN 1 WHEN 'location' THEN 10 WHEN 'voice' THEN 100 END), 0) AS BIGINT) AS flag,
  CASE WHEN coalesce(sum(CASE ok.feed WHEN 'data' THEN 1 WHEN 'location' THEN 10 WHEN 'voice' THEN 100 END), 0) = 111
       THEN 'READY' ELSE 'WAIT' END AS state,
  coalesce(list_sort(list(ok.feed) FILTER (WHERE ok.feed IS NOT NULL)), []) AS loaded_feeds
FROM (SELECT DISTINCT report_time FROM r) s LEFT JOIN ok ON ok.report_time = s.report_time
GROUP BY s.report_time
