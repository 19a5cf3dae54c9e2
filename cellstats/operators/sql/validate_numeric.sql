-- 'Y' when a coordinate text is a decimal literal, NULL or empty.
SELECT inquiry_id,
  CASE WHEN latitude IS NULL OR trim(latitude) = '' THEN 'Y'
       WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'Y' ELSE 'N' END AS lat_ok,
  CASE WHEN longitude IS NULL OR trim(longitude) = '' THEN 'Y'
       WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'Y' ELSE 'N' END AS lon_ok
FROM complaints
