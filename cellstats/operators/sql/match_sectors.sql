-- Complaint and sector pairs by cross join and the exact coverage test (as of 2026-06-01).
WITH c AS (
  SELECT inquiry_id, registration_date, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon
  FROM complaints
  WHERE regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), s AS (
  SELECT * FROM cell_sites WHERE width > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND azimuth IS NOT NULL AND avg_ms_bs_distance IS NOT NULL
), p AS (
  SELECT c.inquiry_id, s.site_id, s.cell_id, s.lac, s.width, s.azimuth, 2 * s.avg_ms_bs_distance AS radius,
    6371 * acos(greatest(-1, least(1, sin(s.latitude * 0.0174532925) * sin(c.lat * 0.0174532925)
      + cos(s.latitude * 0.0174532925) * cos(c.lat * 0.0174532925) * cos((c.lon - s.longitude) * 0.0174532925)))) AS distance,
    round(date_diff('second', c.registration_date, TIMESTAMP '2026-06-01 00:00:00') / 86400.0) AS age,
    fmod(degrees(atan2(sin((s.longitude - c.lon) * 0.0174532925) * cos(s.latitude * 0.0174532925),
      cos(c.lat * 0.0174532925) * sin(s.latitude * 0.0174532925)
      - sin(c.lat * 0.0174532925) * cos(s.latitude * 0.0174532925) * cos((s.longitude - c.lon) * 0.0174532925))) + 180, 360) AS bearing
  FROM c CROSS JOIN s
)
SELECT inquiry_id, site_id, cell_id, lac, width, azimuth, radius, distance, CAST(age AS BIGINT) AS age, bearing
FROM p WHERE distance < radius AND abs(bearing - azimuth) < width / 2
