-- Phone numbers masked in their last three characters, one number revealed.
WITH v AS (SELECT DISTINCT ON (record_id) record_id, msisdn, calling_number, called_number FROM voice_cdr)
SELECT record_id,
  CASE WHEN msisdn IS NULL OR msisdn = '' THEN NULL WHEN msisdn = '76000001000' THEN msisdn
       ELSE left(msisdn, greatest(length(msisdn) - 3, 0)) || regexp_replace(right(msisdn, 3), '[0-9]', '*', 'g') END AS msisdn,
  CASE WHEN calling_number IS NULL OR calling_number = '' THEN NULL WHEN calling_number = '76000001000' THEN calling_number
       ELSE left(calling_number, greatest(length(calling_number) - 3, 0)) || regexp_replace(right(calling_number, 3), '[0-9]', '*', 'g') END AS calling_number,
  CASE WHEN called_number IS NULL OR called_number = '' THEN NULL WHEN called_number = '76000001000' THEN called_number
       ELSE left(called_number, greatest(length(called_number) - 3, 0)) || regexp_replace(right(called_number, 3), '[0-9]', '*', 'g') END AS called_number
FROM v
