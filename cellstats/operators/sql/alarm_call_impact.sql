-- Per site and day: calls served and calls during an alarm on that site.
WITH n AS (WITH v AS (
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
), a AS (
  SELECT DISTINCT ON (alarm_id) site_id, alarm_time_start AS s, coalesce(alarm_time_stop, prdv_time_stop_webmap) AS e
  FROM site_alarms
), cs AS (
  SELECT DISTINCT n.record_id, c.site_id, n.start, n."end" FROM n JOIN cell_sites c ON c.lac = n.thelac AND c.cell_id = n.cellid
), f AS (
  SELECT cs.*, EXISTS (SELECT 1 FROM a WHERE a.site_id = cs.site_id
                       AND (cs.start BETWEEN a.s AND a.e OR cs."end" BETWEEN a.s AND a.e)) AS hit FROM cs
)
SELECT site_id, CAST(start AS DATE) AS day, count(*) AS calls, count(*) FILTER (WHERE hit) AS alarm_calls,
       count(*) FILTER (WHERE hit) / count(*) AS alarm_share
FROM f GROUP BY site_id, CAST(start AS DATE)
