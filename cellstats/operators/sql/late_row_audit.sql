-- Records whose first delivery was loaded after the last finished load of their slot was logged.
WITH record AS (
  SELECT DISTINCT 'location' AS feed, record_id, date_occurrence AS happened FROM vlr_records
  UNION ALL SELECT DISTINCT 'data', record_id, open_time FROM data_sessions
  UNION ALL SELECT DISTINCT 'voice', record_id, event_date FROM voice_cdr
), delivery AS (
  SELECT 'location' AS feed, * FROM vlr_loads UNION ALL SELECT 'data', * FROM session_loads
  UNION ALL SELECT 'voice', * FROM voice_loads
), first_load AS (SELECT feed, record_id, min(loaded_at) AS loaded_at FROM delivery GROUP BY ALL),
built AS (SELECT report_time, feed, max(stop_time) AS built_at FROM task_log
          WHERE report_name = 'cell_activity' AND status = 'DONE' GROUP BY ALL)
SELECT b.feed, b.report_time, count(*) AS rows, count(*) FILTER (WHERE loaded_at > built_at) AS late_rows,
       count(*) FILTER (WHERE loaded_at IS NULL) AS unknown_rows,
       max(date_diff('second', built_at, loaded_at)) FILTER (WHERE loaded_at > built_at) AS max_delay_seconds
FROM record r LEFT JOIN first_load f ON f.feed = r.feed AND f.record_id = r.record_id
JOIN built b ON b.feed = r.feed AND b.report_time = time_bucket(INTERVAL 3 HOUR, happened, TIMESTAMP '2026-01-01') + INTERVAL 3 HOUR
GROUP BY b.feed, b.report_time HAVING late_rows > 0
