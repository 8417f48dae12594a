-- Differences between the gas of the transaction feed and of the fee feed, per chain and day.
WITH txs AS (
  SELECT blockchain, hash, min(block_time) AS time, max(gas_used) AS g FROM evm_transactions
  WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY ALL
), fees AS (
  SELECT blockchain, tx_hash AS hash, min(block_time) AS time, max(gas_used) AS r, sum(gas_used) AS total FROM gas_fees
  WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY ALL
), both_feeds AS (
  SELECT blockchain, date_trunc('day', coalesce(t.time, f.time) AT TIME ZONE 'UTC') AS day, g, r, total
  FROM txs t FULL JOIN fees f USING (blockchain, hash)
)
SELECT blockchain, day,
  CAST(coalesce(sum(g), 0) AS BIGINT) AS transactions_gas,
  CAST(coalesce(sum(g) FILTER (r IS NULL), 0) AS BIGINT) AS missing_gas,
  CAST(coalesce(sum(r - g), 0) AS BIGINT) AS changed_gas,
  CAST(coalesce(sum(r) FILTER (g IS NULL), 0) AS BIGINT) AS unknown_gas,
  CAST(coalesce(sum(total - r), 0) AS BIGINT) AS repeated_gas,
  CAST(coalesce(sum(total), 0) AS BIGINT) AS fees_gas
FROM both_feeds GROUP BY ALL
