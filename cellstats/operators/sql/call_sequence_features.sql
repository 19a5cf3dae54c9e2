-- Previous counterpart, idle gap and epoch seconds of the kept calls.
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
), k AS (SELECT record_id FROM (WITH d AS (WITH n AS (WITH v AS (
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
), x AS (
  SELECT *,
    row_number() OVER (PARTITION BY subscriber, start ORDER BY rec_type ASC NULLS LAST, record_id) AS rk,
    coalesce(lag("end") OVER (PARTITION BY subscriber ORDER BY "end", record_id), "end") AS prev_end,
    coalesce(lead(start) OVER (PARTITION BY subscriber ORDER BY start, rec_type ASC NULLS LAST, record_id), start) AS next_start,
    row_number() OVER (PARTITION BY subscriber ORDER BY start, rec_type ASC NULLS LAST, record_id) AS pos
  FROM d
)
SELECT record_id, subscriber, rec_type, start, "end", duration FROM x
WHERE (rk = 1
       AND NOT (rec_type IN (11, 12) AND (date_diff('second', prev_end, start) <= 5
                OR (date_diff('second', "end", next_start) <= 2 AND duration < 5)
                OR (date_diff('second', start, next_start) <= 5 AND duration > 5)))
       AND NOT (date_diff('second', prev_end, start) <= 5 AND rec_type = 17))
   OR (pos = 1 AND rec_type NOT IN (11, 12) AND next_start >= "end")
)),
x AS (SELECT d.*, CASE WHEN rec_type IN (2, 11) THEN msisdn WHEN rec_type = 3 THEN number_c ELSE called_number END AS cp
      FROM d WHERE record_id IN (SELECT record_id FROM k)),
y AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber ORDER BY start, rec_type ASC NULLS LAST, record_id) AS pos,
    lag(cp) OVER (PARTITION BY subscriber ORDER BY start, rec_type ASC NULLS LAST, record_id) AS pcp,
    coalesce(lag("end") OVER (PARTITION BY subscriber ORDER BY "end", record_id), "end") AS pend
  FROM x
)
SELECT record_id, subscriber, CASE WHEN pos = 1 THEN cp ELSE pcp END AS prev_b_num,
  CAST(CASE WHEN pos = 1 THEN 10000 ELSE date_diff('second', pend, start) END AS BIGINT) AS weight,
  CAST(epoch(start) AS BIGINT) AS unix_time
FROM y
