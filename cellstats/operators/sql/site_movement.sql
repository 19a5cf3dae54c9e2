-- Successive location records of a subscriber at different sites, per day of the later one.
WITH listing AS (SELECT lac, cell_id, min(site_id) AS site_id FROM cell_sites GROUP BY ALL),
step AS (
  SELECT CAST(date_occurrence AS DATE) AS day, msisdn, site_id AS to_site,
         lag(site_id) OVER (PARTITION BY msisdn ORDER BY date_occurrence, record_id) AS from_site
  FROM (SELECT DISTINCT * FROM vlr_records) v JOIN listing l ON l.lac = v.lac AND l.cell_id = v.cellid
  WHERE msisdn IS NOT NULL
)
SELECT day, from_site, to_site, count(*) AS moves, count(DISTINCT msisdn) AS subscribers
FROM step WHERE from_site <> to_site GROUP BY ALL
