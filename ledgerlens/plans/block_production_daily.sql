-- Blocks, missing block numbers, seconds and gas per block for each chain and day.
WITH tx AS (
  SELECT DISTINCT hash, blockchain, block_number, block_time, gas_used FROM evm_transactions WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), blocks AS (
  SELECT blockchain, block_number AS b, min(block_time) AS t, sum(gas_used) AS gas, count(*) AS n FROM tx GROUP BY 1, 2
), gaps AS (
  SELECT *, coalesce(b - lag(b) OVER (PARTITION BY blockchain ORDER BY b) - 1, 0) AS skipped FROM blocks
)
SELECT blockchain, CAST(date_trunc('day', t) AS TIMESTAMP) AS day, min(b) AS first_block, max(b) AS last_block, count(*) AS blocks,
  CAST(sum(skipped) AS BIGINT) AS skipped_blocks, CAST(sum(n) AS BIGINT) AS transactions,
  (epoch_us(arg_max(t, b)) - epoch_us(arg_min(t, b))) / 1e6 / nullif(max(b) - min(b), 0) AS seconds_per_block,
  avg(gas) AS avg_block_gas, CAST(max(gas) AS BIGINT) AS max_block_gas
FROM gaps GROUP BY 1, 2
