-- Senders first seen on each UTC day on base; a NULL sender counts once.
SELECT CAST(date_trunc('day', first_time) AS TIMESTAMP) AS day, CAST(count(*) AS BIGINT) AS new_addresses
FROM (
  SELECT lower("from") AS address, min(block_time) AS first_time
  FROM evm_transactions
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  GROUP BY 1
) GROUP BY 1
