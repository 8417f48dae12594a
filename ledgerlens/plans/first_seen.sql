-- Each base sender's first transaction time, the smallest hash at that time,
-- and its number of distinct transactions.
WITH tx AS (
  SELECT DISTINCT * FROM evm_transactions
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL
), ranked AS (
  SELECT lower("from") AS address, block_time, lower(hash) AS h,
         row_number() OVER (PARTITION BY lower("from") ORDER BY block_time, lower(hash)) AS rn,
         count(*) OVER (PARTITION BY lower("from")) AS n
  FROM tx
)
SELECT address, CAST(block_time AS TIMESTAMP) AS first_time, h AS first_hash, CAST(n AS BIGINT) AS tx_count
FROM ranked WHERE rn = 1
