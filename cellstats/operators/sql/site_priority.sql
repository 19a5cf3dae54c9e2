-- Highest priority of the map rectangles holding each short-id site, 0 when none.
WITH s AS (SELECT DISTINCT site_id FROM cell_sites WHERE length(CAST(site_id AS VARCHAR)) < 6),
hit AS (
  SELECT c.site_id, max(g.color_priority) AS p
  FROM cell_sites c JOIN map_grid g
    ON c.latitude > g.lat1 AND c.latitude <= g.lat2 AND c.longitude > g.lon1 AND c.longitude <= g.lon2
  WHERE length(CAST(c.site_id AS VARCHAR)) < 6 GROUP BY c.site_id
)
SELECT s.site_id, CAST(coalesce(hit.p, 0) AS BIGINT) AS priority FROM s LEFT JOIN hit ON hit.site_id = s.site_id
