-- Rows, empty and invalid values of text columns meant to hold numbers.
SELECT 'complaints' AS table_name, 'latitude' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE latitude IS NULL OR trim(latitude) = '') AS empty,
  count(*) FILTER (WHERE NOT (latitude IS NULL OR trim(latitude) = '') AND NOT regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad
FROM complaints
UNION ALL SELECT 'complaints', 'longitude', count(*), count(*) FILTER (WHERE longitude IS NULL OR trim(longitude) = ''),
  count(*) FILTER (WHERE NOT (longitude IS NULL OR trim(longitude) = '') AND NOT regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
FROM complaints
UNION ALL SELECT 'voice_cdr', 'cause_for_termination', count(*),
  count(*) FILTER (WHERE cause_for_termination IS NULL OR trim(cause_for_termination) = ''),
  count(*) FILTER (WHERE NOT (cause_for_termination IS NULL OR trim(cause_for_termination) = '')
                   AND NOT regexp_full_match(trim(cause_for_termination), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
FROM voice_cdr
