-- Each subscriber's last location record per three-hour slot (slots end-labelled, aligned to midnight).
WITH s AS (
  SELECT *, date_trunc('day', date_occurrence)
            + to_hours(CAST(floor(hour(date_occurrence) / 3) * 3 + 3 AS INTEGER)) AS report_time
  FROM vlr_records WHERE date_occurrence IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY report_time, msisdn
                               ORDER BY date_occurrence DESC, record_id DESC) AS rn
  FROM s
)
SELECT report_time, msisdn, record_id, date_occurrence, imei, lac, cellid FROM r WHERE rn = 1
