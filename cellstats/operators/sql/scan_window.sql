-- Voice rows of the first week of April, half-open.
SELECT * FROM voice_cdr WHERE event_date >= TIMESTAMP '2026-04-01 00:00:00' AND event_date < TIMESTAMP '2026-04-08 00:00:00'
