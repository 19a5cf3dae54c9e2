-- Type allocation codes seen in the location feed that the handset table lacks.
WITH v AS (SELECT DISTINCT ON (record_id) * FROM vlr_records)
SELECT substr(imei, 1, 8) AS tac, count(*) AS records, count(DISTINCT msisdn) AS subscribers
FROM v WHERE imei IS NOT NULL AND substr(imei, 1, 8) NOT IN (SELECT tac FROM handsets)
GROUP BY 1
