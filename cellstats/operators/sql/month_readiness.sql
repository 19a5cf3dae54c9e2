-- Days not marked Ok per month and preparation field.
WITH d AS (
  SELECT date_trunc('month', report_time)::DATE AS month, feed, status FROM task_log WHERE report_name = 'call_stats_day'
), m AS (SELECT DISTINCT month FROM d),
f AS (SELECT * FROM (VALUES ('status_calls'), ('status_zerocalls'), ('is_stats_merged'), ('is_stats_transfered')) t(field)),
c AS (
  SELECT month, feed AS field, count(*) FILTER (WHERE status IS NULL OR status <> 'Ok') AS not_ok FROM d GROUP BY ALL
)
SELECT m.month, f.field, c.not_ok, coalesce(c.not_ok = 0, false) AS ready
FROM m CROSS JOIN f LEFT JOIN c ON c.month = m.month AND c.field = f.field
