-- Subscribers last seen per cell and slot in the location feed, by device bucket.
WITH s AS (
  SELECT *, date_trunc('day', date_occurrence)
            + to_hours(CAST(floor(hour(date_occurrence) / 3) * 3 + 3 AS INTEGER)) AS report_time
  FROM vlr_records WHERE date_occurrence IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY report_time, msisdn
                               ORDER BY date_occurrence DESC, record_id DESC) AS rn
  FROM s
), l AS (
  SELECT r.*, h.device_type FROM r LEFT JOIN handsets h ON substr(r.imei, 1, 8) = h.tac WHERE rn = 1
)
SELECT report_time, lac, cellid,
       count(msisdn) AS vlr_count,
       CAST(0 AS BIGINT) AS old_subs_count,
       count(*) FILTER (WHERE device_type = 'Phone') AS phones,
       count(*) FILTER (WHERE device_type IN ('Smartphone', 'SmartPhone', 'Mobile Phone/Feature phone')) AS smartphones,
       count(*) FILTER (WHERE device_type IN ('USB modem', 'Modem')) AS modems,
       count(*) FILTER (WHERE device_type IN ('WLAN Router', 'Router')) AS routers,
       count(*) FILTER (WHERE device_type = 'Tablet') AS tablets,
       count(*) FILTER (WHERE device_type = 'Data card') AS data_cards,
       count(*) FILTER (WHERE device_type = 'Network device') AS network_devices,
       count(*) FILTER (WHERE device_type = 'Laptop') AS laptops,
       count(*) FILTER (WHERE device_type IS NULL OR device_type NOT IN (
           'Phone', 'Smartphone', 'SmartPhone', 'Mobile Phone/Feature phone', 'USB modem', 'Modem',
           'WLAN Router', 'Router', 'Tablet', 'Data card', 'Network device', 'Laptop')) AS others
FROM l GROUP BY report_time, lac, cellid
