-- The monthly statistics with the digits among a number's last three characters hidden.
SELECT * REPLACE (nullif(left(msisdn, -3) || regexp_replace(right(msisdn, 3), '[0-9]', '*', 'g'), '') AS msisdn)
FROM ({monthly_call_stats}) AS stats
