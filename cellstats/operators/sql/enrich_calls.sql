-- Calls with clear-code, site and handset fields and display defaults.
WITH d AS (WITH n AS (WITH v AS (
  SELECT DISTINCT ON (record_id) record_id, event_date, rec_type, msisdn, nullif(exchange_id, '') AS exchange_id,
         nullif(cause_for_termination, '') AS cause_for_termination,
         nullif(calling_number, '') AS calling_number, nullif(called_number, '') AS called_number,
         nullif(orig_calling_number, '') AS orig_calling_number, nullif(forwarding_number, '') AS forwarding_number,
         nullif(forwarded_to_number, '') AS forwarded_to_number, nullif(calling_imei, '') AS calling_imei,
         nullif(called_imei, '') AS called_imei, nullif(forwarding_imei, '') AS forwarding_imei,
         nullif(calling_imsi, '') AS calling_imsi, nullif(called_imsi, '') AS called_imsi,
         nullif(forwarding_imsi, '') AS forwarding_imsi, mcz_duration, az_duration, lac, cellid,
         forwarding_first_lac, forwarding_first_ci, calling_subs_first_lac, calling_subs_first_ci
  FROM voice_cdr
)
SELECT record_id, nullif(msisdn, '') AS subscriber, rec_type, exchange_id AS msc,
  CASE WHEN rec_type = 3 OR rec_type IS NULL THEN coalesce(orig_calling_number, nullif(msisdn, ''))
       ELSE regexp_replace(calling_number, '^7', '') END AS msisdn,
  CASE WHEN rec_type = 3 OR rec_type IS NULL THEN forwarding_number
       ELSE regexp_replace(called_number, '^7', '') END AS called_number,
  CASE WHEN rec_type = 3 THEN forwarded_to_number ELSE '-' END AS number_c,
  CASE WHEN rec_type = 3 THEN forwarding_imei WHEN rec_type = 2 THEN called_imei ELSE calling_imei END AS imei,
  CASE WHEN rec_type = 3 THEN forwarding_imsi WHEN rec_type = 2 THEN called_imsi ELSE calling_imsi END AS imsi,
  CAST(coalesce(mcz_duration, az_duration, 0) AS BIGINT) AS duration,
  coalesce(cellid, CASE WHEN forwarding_first_ci = 65535 THEN 0 ELSE forwarding_first_ci END) AS cellid,
  coalesce(lac, CASE WHEN forwarding_first_lac = 65535 THEN 0 ELSE forwarding_first_lac END) AS thelac,
  calling_subs_first_ci AS first_cellid, calling_subs_first_lac AS first_lac,
  event_date AS start, event_date + to_seconds(coalesce(mcz_duration, az_duration, 0)) AS "end",
  cause_for_termination
FROM v
), r AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber, start ORDER BY msc ASC NULLS LAST, record_id) AS rn FROM n
)
SELECT record_id, subscriber, rec_type, msc, msisdn, called_number, number_c, imei, imsi, duration, cellid, thelac,
       first_cellid, first_lac, start, "end", cause_for_termination
FROM r WHERE rn <> 2 AND called_number IS NOT NULL AND NOT starts_with(called_number, 'B')
)
SELECT d.record_id, d.subscriber, d.rec_type, coalesce(d.msc, 'Не определен') AS msc,
  coalesce(d.msisdn, 'Не определен') AS msisdn, d.called_number, d.number_c,
  coalesce(d.imei, 'Не определен') AS imei, coalesce(d.imsi, 'Не определен') AS imsi, d.duration,
  coalesce(d.cellid, 0) AS cellid, coalesce(d.thelac, 0) AS thelac, d.first_cellid, d.first_lac, d.start, d."end",
  d.cause_for_termination, c.category, coalesce(c.description_full, 'Отсутствует') AS description_full,
  s.site_id, s.latitude, s.longitude, coalesce(s.bs_type, '-') AS bs_type, coalesce(s.band, '-') AS bs_band,
  substr(coalesce(h.marketing_name, ''), 1, 48) || ' ' || substr(coalesce(h.model_name, ''), 1, 30) AS model,
  coalesce(h.band, 'Не определен') AS band
FROM d LEFT JOIN clear_codes c ON c.clearcode = d.cause_for_termination
LEFT JOIN cell_sites s ON s.lac = d.thelac AND s.cell_id = d.cellid
LEFT JOIN handsets h ON h.tac = substr(d.imei, 1, 8)
