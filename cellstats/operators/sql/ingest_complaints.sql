-- Complaints with usable coordinates, one per inquiry (later registration, then greater lat, lon).
WITH c AS (
  SELECT inquiry_id, site_id, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon, registration_date
  FROM complaints
  WHERE regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND abs(CAST(trim(latitude) AS DOUBLE)) <= 90 AND abs(CAST(trim(longitude) AS DOUBLE)) <= 180
)
SELECT inquiry_id, site_id, lat, lon, registration_date FROM (
  SELECT *, row_number() OVER (PARTITION BY inquiry_id ORDER BY registration_date DESC, lat DESC, lon DESC) AS rn FROM c)
WHERE rn = 1
