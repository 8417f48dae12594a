-- Every base sender classified as new, active, dormant or churned.
SELECT address, CAST(first_time AS TIMESTAMP) AS first_time, CAST(last_time AS TIMESTAMP) AS last_time, CAST(tx_count AS BIGINT) AS tx_count,
  CASE WHEN first_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 7 DAY THEN 'new'
       WHEN last_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 30 DAY THEN 'active'
       WHEN last_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 90 DAY THEN 'dormant' ELSE 'churned' END AS status
FROM (
  SELECT lower("from") AS address, min(block_time) AS first_time, max(block_time) AS last_time, count(*) AS tx_count
  FROM (SELECT DISTINCT * FROM evm_transactions WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL)
  GROUP BY 1
)
