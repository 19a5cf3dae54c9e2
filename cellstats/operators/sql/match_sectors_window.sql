-- Window complaints (May 2026) paired with sectors by cross join, capped radius, full-width angle test.
WITH c AS (
  SELECT inquiry_id, registration_date, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon
  FROM complaints
  WHERE regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND registration_date >= TIMESTAMP '2026-05-01' AND registration_date < TIMESTAMP '2026-06-01'
), s AS (
  SELECT * FROM cell_sites WHERE width > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND azimuth IS NOT NULL AND avg_ms_bs_distance IS NOT NULL
), p AS (
  SELECT c.inquiry_id, s.site_id, least(2 * s.avg_ms_bs_distance, 4) AS radius, s.azimuth, s.width, c.registration_date,
    6371 * acos(greatest(-1, least(1, sin(s.latitude * 0.0174532925) * sin(c.lat * 0.0174532925)
      + cos(s.latitude * 0.0174532925) * cos(c.lat * 0.0174532925) * cos((c.lon - s.longitude) * 0.0174532925)))) AS distance,
    fmod(degrees(atan2(sin((s.longitude - c.lon) * 0.0174532925) * cos(s.latitude * 0.0174532925),
      cos(c.lat * 0.0174532925) * sin(s.latitude * 0.0174532925)
      - sin(c.lat * 0.0174532925) * cos(s.latitude * 0.0174532925) * cos((s.longitude - c.lon) * 0.0174532925))) + 180, 360) AS bearing
  FROM c CROSS JOIN s
)
SELECT inquiry_id, site_id, radius, distance, registration_date, bearing
FROM p WHERE distance <= radius AND abs(((bearing - azimuth + 180) % 360) - 180) <= width
