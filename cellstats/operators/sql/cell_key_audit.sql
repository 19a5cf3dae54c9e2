-- Cells listed more than once in the cell table.
SELECT lac, cell_id, count(*) AS listings, count(DISTINCT site_id) AS sites,
       count(DISTINCT (site_id, lac, cell_id, bs_type, band, latitude, longitude, azimuth, width, avg_ms_bs_distance, problem_index)) > 1 AS differing
FROM cell_sites GROUP BY lac, cell_id HAVING count(*) >= 2
