-- The statistics of March 2026, if no day of either preparation field is open.
SELECT * FROM ({monthly_call_stats}) AS stats
WHERE mmonth = DATE '2026-03-01' AND 2 = (
  SELECT count(*) FROM (
    SELECT feed FROM task_log
    WHERE report_name = 'call_stats_day' AND feed IN ('status_calls', 'status_zerocalls')
      AND report_time >= DATE '2026-03-01' AND report_time < DATE '2026-04-01'
    GROUP BY feed HAVING bool_and(coalesce(status = 'Ok', false))) AS ready)
