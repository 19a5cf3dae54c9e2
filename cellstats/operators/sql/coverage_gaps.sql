-- Uncovered complaints with the nearest of all listed positions, by comparing every pair.
WITH c AS (
  SELECT inquiry_id, registration_date, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon
  FROM complaints
  WHERE regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND inquiry_id NOT IN (SELECT inquiry_id FROM ({match_sectors}))
), p AS (
  SELECT c.inquiry_id, c.registration_date, s.site_id,
    6371 * acos(greatest(-1, least(1, sin(s.latitude * 0.0174532925) * sin(c.lat * 0.0174532925)
      + cos(s.latitude * 0.0174532925) * cos(c.lat * 0.0174532925) * cos((c.lon - s.longitude) * 0.0174532925)))) AS distance
  FROM c LEFT JOIN cell_sites s ON s.latitude IS NOT NULL AND s.longitude IS NOT NULL
)
SELECT inquiry_id, registration_date, site_id, distance FROM p
QUALIFY row_number() OVER (PARTITION BY inquiry_id ORDER BY distance, site_id) = 1
