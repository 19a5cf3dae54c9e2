-- Rows, rows not DONE and FAILED rows per report name in the first quarter of the span.
SELECT report_name, count(*) AS rows,
       count(*) FILTER (WHERE status IS NULL OR status <> 'DONE') AS not_done,
       count(*) FILTER (WHERE status IS NOT DISTINCT FROM 'FAILED') AS with_status
FROM task_log
WHERE report_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-05-31 23:59:59'
GROUP BY report_name
