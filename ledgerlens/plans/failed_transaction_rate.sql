-- Failed share per chain, day and method selector over the last 30 days.
SELECT blockchain, CAST(date_trunc('day', block_time) AS TIMESTAMP) AS day, coalesce(lower(method_id), 'none') AS method,
  CAST(count(*) AS BIGINT) AS transactions, CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failed,
  count(*) FILTER (WHERE NOT success) * 100.0 / count(*) AS failure_pct
FROM (SELECT DISTINCT * FROM evm_transactions WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 30 DAY)
GROUP BY 1, 2, 3
