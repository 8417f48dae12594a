-- Per chain and UTC day over distinct transactions: transactions, distinct
-- senders, senders first seen on the chain that day, gas and failures.
WITH tx AS (SELECT DISTINCT * FROM evm_transactions WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'),
firsts AS (
  SELECT blockchain, date_trunc('day', min(block_time)) AS day FROM tx WHERE "from" IS NOT NULL
  GROUP BY blockchain, lower("from")
), new_ AS (SELECT blockchain, day, count(*) AS n FROM firsts GROUP BY 1, 2)
SELECT t.blockchain, CAST(date_trunc('day', t.block_time) AS TIMESTAMP) AS day, CAST(count(*) AS BIGINT) AS transactions,
  CAST(count(DISTINCT lower(t."from")) AS BIGINT) AS active_addresses,
  CAST(coalesce(max(n.n), 0) AS BIGINT) AS new_addresses,
  CAST(sum(t.gas_used) AS BIGINT) AS gas_used, CAST(count(*) FILTER (WHERE NOT t.success) AS BIGINT) AS failed_transactions
FROM tx t LEFT JOIN new_ n ON n.blockchain = t.blockchain AND n.day = date_trunc('day', t.block_time)
GROUP BY t.blockchain, date_trunc('day', t.block_time)
