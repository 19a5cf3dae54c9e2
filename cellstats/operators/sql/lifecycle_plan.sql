-- Daily periods of voice records with retention (60 days) and archive (30 days) actions at 2026-06-01 12:00.
SELECT date_trunc('day', event_date) AS period_start, count(*) AS rows,
  CASE WHEN date_trunc('day', event_date) < TIMESTAMP '2026-06-01 12:00:00' - INTERVAL 60 DAY THEN 'drop'
       WHEN date_trunc('day', event_date) < TIMESTAMP '2026-06-01 12:00:00' - INTERVAL 30 DAY THEN 'archive'
       ELSE 'keep' END AS action
FROM voice_cdr WHERE event_date IS NOT NULL GROUP BY 1
