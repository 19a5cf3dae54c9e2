-- Candidate slots from 2026-03-01 00:00 to 2026-06-01 00:00 every 3 hours lacking a DONE feed.
WITH c AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-01 00:00:00', TIMESTAMP '2026-06-01 00:00:00', INTERVAL 3 HOUR)) AS report_time),
ok AS (SELECT DISTINCT report_time, feed FROM task_log
       WHERE report_name = 'cell_activity' AND status = 'DONE' AND feed IN ('data', 'location', 'voice')),
j AS (
  SELECT c.report_time, list(ok.feed) FILTER (WHERE ok.feed IS NOT NULL) AS feeds,
         coalesce(sum(CASE ok.feed WHEN 'data' THEN 1 WHEN 'location' THEN 10 WHEN 'voice' THEN 100 END), 0) AS flag
  FROM c LEFT JOIN ok ON ok.report_time = c.report_time GROUP BY c.report_time
)
SELECT report_time, CAST(flag AS BIGINT) AS flag,
       list_sort(list_filter(['data', 'location', 'voice'], lambda f: NOT list_contains(coalesce(feeds, []), f))) AS missing_feeds
FROM j WHERE flag <> 111
