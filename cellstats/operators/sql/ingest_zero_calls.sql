-- Distinct zero-duration calls with a start time, with their load day.
SELECT DISTINCT call_start_time, nullif(direction_number, '') AS direction_number, a_lac, cell_id,
       CAST(call_start_time AS DATE) AS load_day
FROM zero_calls WHERE call_start_time IS NOT NULL
