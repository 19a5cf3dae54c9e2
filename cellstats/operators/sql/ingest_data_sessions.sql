-- Good data sessions (time and cell present), one per record id, with their load day.
SELECT DISTINCT ON (record_id) record_id, open_time, nullif(msisdn, '') AS msisdn, lac, cellid, CAST(open_time AS DATE) AS load_day
FROM data_sessions WHERE open_time IS NOT NULL AND lac IS NOT NULL AND cellid IS NOT NULL AND record_id IS NOT NULL
