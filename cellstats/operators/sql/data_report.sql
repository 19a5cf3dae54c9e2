-- Subscribers whose latest data session in the slot opened in the cell (ties count in every cell).
WITH s AS (
  SELECT DISTINCT date_trunc('day', open_time)
            + to_hours(CAST(floor(hour(open_time) / 3) * 3 + 3 AS INTEGER)) AS report_time,
         msisdn, open_time, lac, cellid
  FROM data_sessions WHERE open_time IS NOT NULL AND msisdn IS NOT NULL
), m AS (
  SELECT report_time, msisdn, max(open_time) AS last_time FROM s GROUP BY report_time, msisdn
)
SELECT s.report_time, s.lac, s.cellid, count(DISTINCT s.msisdn) AS data_count
FROM s JOIN m ON s.report_time = m.report_time AND s.msisdn = m.msisdn AND s.open_time = m.last_time
GROUP BY s.report_time, s.lac, s.cellid
