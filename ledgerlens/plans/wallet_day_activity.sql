-- Per base sender and UTC day in the last year up to yesterday's midnight:
-- transactions, gas, and whether the sender was at most 7 days old.
WITH tx AS (
  SELECT lower("from") AS sender, block_time, gas_used FROM evm_transactions
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), firsts AS (
  SELECT sender, min(block_time) AS first_time FROM tx GROUP BY 1
)
SELECT CAST(date_trunc('day', t.block_time) AS TIMESTAMP) AS day, t.sender AS address,
       CASE WHEN min(f.first_time) >= date_trunc('day', t.block_time) - INTERVAL 7 DAY THEN 'New User' ELSE 'Old User' END AS user_type,
       CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(t.gas_used) AS BIGINT) AS gas_used
FROM tx t JOIN firsts f ON t.sender = f.sender
WHERE t.block_time BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' - INTERVAL 365 DAY
                       AND TIMESTAMPTZ '2024-01-30 00:00:00+00' - INTERVAL 1 DAY
GROUP BY date_trunc('day', t.block_time), t.sender
