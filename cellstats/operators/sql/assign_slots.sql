-- Every feed record with its slot end.
SELECT 'location' AS feed, record_id, date_occurrence AS event_time, date_trunc('day', date_occurrence) + to_hours(CAST(floor(hour(date_occurrence) / 3) * 3 + 3 AS INTEGER)) AS report_time FROM vlr_records
UNION ALL SELECT 'data', record_id, open_time, date_trunc('day', open_time) + to_hours(CAST(floor(hour(open_time) / 3) * 3 + 3 AS INTEGER)) FROM data_sessions
UNION ALL SELECT 'voice', record_id, event_date, date_trunc('day', event_date) + to_hours(CAST(floor(hour(event_date) / 3) * 3 + 3 AS INTEGER)) FROM voice_cdr
