-- Good location records (time and cell present), one per record id, with their load day.
SELECT DISTINCT ON (record_id) record_id, date_occurrence, nullif(msisdn, '') AS msisdn, nullif(imei, '') AS imei, lac, cellid,
       CAST(date_occurrence AS DATE) AS load_day
FROM vlr_records WHERE date_occurrence IS NOT NULL AND lac IS NOT NULL AND cellid IS NOT NULL AND record_id IS NOT NULL
