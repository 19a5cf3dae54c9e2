-- Time cut at every alarm edge and month start; pieces under some alarm are down, adjoining ones are one outage.
WITH alarm AS (
  SELECT DISTINCT site_id, alarm_time_start AS s, coalesce(alarm_time_stop, prdv_time_stop_webmap) AS e FROM site_alarms
  WHERE coalesce(alarm_time_stop, prdv_time_stop_webmap) > alarm_time_start
), edge AS (  -- every moment at which something changes cuts a site's time into pieces
  SELECT site_id, s AS t FROM alarm UNION SELECT site_id, e FROM alarm
  UNION SELECT site_id, unnest(generate_series(date_trunc('month', s), e, INTERVAL 1 MONTH)) FROM alarm
), piece AS (
  SELECT site_id, t, lead(t) OVER (PARTITION BY site_id ORDER BY t) AS u FROM edge
), down AS (
  SELECT site_id, t, u FROM piece
  WHERE EXISTS (SELECT 1 FROM alarm a WHERE a.site_id = piece.site_id AND a.s <= t AND a.e >= u)
), marked AS (
  SELECT *, CAST(date_trunc('month', t) AS DATE) AS month, lag(u) OVER (PARTITION BY site_id ORDER BY t) AS before FROM down
)
SELECT site_id, month,
       count(*) FILTER (WHERE before IS NULL OR before < t OR t = month) AS outages,
       CAST(floor(sum(epoch(u - t))) AS BIGINT) AS down_seconds,
       1 - floor(sum(epoch(u - t))) / epoch(month + INTERVAL 1 MONTH - CAST(month AS TIMESTAMP)) AS availability
FROM marked GROUP BY site_id, month
