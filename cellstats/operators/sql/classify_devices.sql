-- Device bucket of every location record's handset.
WITH v AS (SELECT DISTINCT ON (record_id) record_id, imei FROM vlr_records)
SELECT v.record_id, v.imei, substr(v.imei, 1, 8) AS tac,
  CASE WHEN h.device_type = 'Phone' THEN 'phones'
       WHEN h.device_type IN ('Smartphone', 'SmartPhone', 'Mobile Phone/Feature phone') THEN 'smartphones'
       WHEN h.device_type IN ('USB modem', 'Modem') THEN 'modems'
       WHEN h.device_type IN ('WLAN Router', 'Router') THEN 'routers'
       WHEN h.device_type = 'Tablet' THEN 'tablets'
       WHEN h.device_type = 'Network device' THEN 'network_devices'
       WHEN h.device_type = 'Data card' THEN 'data_cards'
       WHEN h.device_type = 'Laptop' THEN 'laptops' ELSE 'others' END AS device_class
FROM v LEFT JOIN handsets h ON h.tac = substr(v.imei, 1, 8)
