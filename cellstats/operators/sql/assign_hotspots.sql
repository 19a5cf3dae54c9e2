-- Window complaints whose best score is above the interpolated 90th percentile of best scores.
WITH m AS (WITH c AS (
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
), sc AS (WITH m AS (WITH c AS (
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
), a AS (
  SELECT *, round(date_diff('second', registration_date, TIMESTAMP '2026-06-01') / 86400.0) + 1 AS age FROM m
  WHERE registration_date < TIMESTAMP '2026-06-01'
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, inquiry_id
                   ORDER BY age / radius DESC, radius, distance, bearing) AS rn FROM a) WHERE rn = 1
)
SELECT site_id, sum(age * radius / greatest(distance, 0.001)) AS e, count(*) AS inquiries FROM one GROUP BY site_id
),
cand AS (SELECT DISTINCT m.inquiry_id, m.site_id, sc.e FROM m LEFT JOIN sc ON sc.site_id = m.site_id),
best AS (
  SELECT inquiry_id, site_id, round(e, 6) AS be FROM (
    SELECT *, row_number() OVER (PARTITION BY inquiry_id ORDER BY e DESC NULLS LAST, site_id) AS rn FROM cand)
  WHERE rn = 1
),
thr AS (SELECT quantile_cont(be, 0.9) AS t FROM best),
near AS (
  SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY m.inquiry_id ORDER BY m.distance, m.radius, m.bearing) AS rn
                 FROM m JOIN best b ON b.inquiry_id = m.inquiry_id AND b.site_id = m.site_id) WHERE rn = 1
)
SELECT 'SP_' || CAST(b.site_id AS VARCHAR) AS sp_id, b.site_id AS site_id_agr, c.site_id AS site_id_cms, c.inquiry_id,
       c.latitude, c.longitude, c.registration_date, n.radius, n.distance, n.bearing
FROM best b JOIN complaints c ON c.inquiry_id = b.inquiry_id JOIN near n ON n.inquiry_id = b.inquiry_id
WHERE b.be > (SELECT t FROM thr)
