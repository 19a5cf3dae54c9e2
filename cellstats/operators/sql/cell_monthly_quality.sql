-- The monthly statistics summed by cell.
SELECT mmonth, lac, cellid, count(DISTINCT msisdn) FILTER (WHERE succ_calls + drop_calls > 0) AS subscribers,
       CAST(sum(succ_calls) AS BIGINT) AS succ_calls, CAST(sum(drop_calls) AS BIGINT) AS drop_calls,
       CAST(coalesce(sum(zero_calls), 0) AS BIGINT) AS zero_calls,
       CASE WHEN sum(succ_calls + drop_calls) > 0 THEN sum(drop_calls) / sum(succ_calls + drop_calls) END AS drop_rate
FROM ({monthly_call_stats}) AS stats GROUP BY mmonth, lac, cellid
