-- Senders on base whose first transaction ever is in the last 24 hours.
SELECT CAST(count(*) AS BIGINT) AS new_addresses_last_24_hours
FROM (
  SELECT lower("from") AS address, min(block_time) AS first_time
  FROM evm_transactions
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL
  GROUP BY 1
) WHERE first_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 24 HOUR
