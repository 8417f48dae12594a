-- Base senders whose earliest row in the last 7 days follows a silence of at least 90 days.
WITH r AS (
  SELECT lower("from") AS address, block_time,
         lag(block_time) OVER (PARTITION BY lower("from") ORDER BY block_time) AS prev
  FROM evm_transactions WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL
), hits AS (
  SELECT address, block_time, prev,
         row_number() OVER (PARTITION BY address ORDER BY block_time) AS rn
  FROM r WHERE block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 7 DAY AND prev IS NOT NULL AND prev <= block_time - INTERVAL 90 DAY
)
SELECT address, CAST(block_time AS TIMESTAMP) AS reactivated_at, CAST(prev AS TIMESTAMP) AS previous_time,
  CAST(floor(epoch(block_time - prev) / 86400) AS INTEGER) AS gap_days
FROM hits WHERE rn = 1
