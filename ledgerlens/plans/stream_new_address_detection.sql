-- Each sender's first transaction per chain over the whole feed.
SELECT blockchain, address, CAST(first_time AS TIMESTAMP) AS first_time, first_hash FROM (
  SELECT blockchain, lower("from") AS address, block_time AS first_time, lower(hash) AS first_hash,
         row_number() OVER (PARTITION BY blockchain, lower("from") ORDER BY block_time, lower(hash)) AS rn
  FROM evm_transactions WHERE "from" IS NOT NULL
) WHERE rn = 1
