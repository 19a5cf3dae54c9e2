-- Per feed: rows with a missing or unlisted cell.
WITH u AS (
  SELECT 'location' AS feed, lac, cellid AS cell FROM (SELECT DISTINCT ON (record_id) * FROM vlr_records)
  UNION ALL SELECT 'data', lac, cellid FROM (SELECT DISTINCT ON (record_id) * FROM data_sessions)
  UNION ALL SELECT 'voice', lac, cellid FROM (SELECT DISTINCT ON (record_id) * FROM voice_cdr)
  UNION ALL SELECT 'zero', a_lac, cell_id FROM (SELECT DISTINCT * FROM zero_calls)
), j AS (
  SELECT u.*, EXISTS (SELECT 1 FROM cell_sites c WHERE c.lac = u.lac AND c.cell_id = u.cell) AS listed FROM u
)
SELECT feed, count(*) AS rows, count(*) FILTER (WHERE lac IS NULL OR cell IS NULL) AS null_cell_rows,
       count(*) FILTER (WHERE lac IS NOT NULL AND cell IS NOT NULL AND NOT listed) AS unknown_cell_rows,
       count(DISTINCT (lac, cell)) FILTER (WHERE lac IS NOT NULL AND cell IS NOT NULL AND NOT listed) AS unknown_cells
FROM j GROUP BY feed
