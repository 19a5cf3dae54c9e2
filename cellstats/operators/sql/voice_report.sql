-- Subscribers whose latest originating or terminating call record in the slot was in the cell.
WITH s AS (
  SELECT *, date_trunc('day', event_date)
            + to_hours(CAST(floor(hour(event_date) / 3) * 3 + 3 AS INTEGER)) AS report_time
  FROM voice_cdr WHERE event_date IS NOT NULL AND rec_type IN (1, 2)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY report_time, msisdn ORDER BY event_date DESC, record_id DESC) AS rn
  FROM s
)
SELECT report_time, lac, cellid, count(msisdn) AS voice_count FROM r WHERE rn = 1 GROUP BY report_time, lac, cellid
