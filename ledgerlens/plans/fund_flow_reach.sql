-- Addresses within three hops of labelled fund wallets over native and token
-- transfers, not passing through hubs.
WITH RECURSIVE hubs AS (SELECT DISTINCT CASE WHEN blockchain = 'solana' THEN address ELSE lower(address) END AS address FROM address_labels WHERE lower(trim(category)) IN ('cex', 'bridge', 'dex', 'mev_bot', 'token')),
seeds AS (SELECT DISTINCT CASE WHEN blockchain = 'solana' THEN address ELSE lower(address) END AS seed FROM address_labels WHERE lower(trim(category)) = 'fund'),
e AS (
  SELECT DISTINCT lower("from") AS a, lower("to") AS b FROM native_transfers
  WHERE tx_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL AND "to" IS NOT NULL AND TRY_CAST(value AS HUGEINT) > 0
  UNION
  SELECT DISTINCT lower("from"), lower("to") FROM evm_token_transfers
  WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL AND "to" IS NOT NULL
),
walk(seed, node, hops) AS (
  SELECT seed, seed, 0 FROM seeds
  UNION
  SELECT w.seed, e.b, w.hops + 1 FROM walk w JOIN e ON e.a = w.node
  WHERE w.hops < 3 AND w.node NOT IN (SELECT address FROM hubs)
)
SELECT node AS address, CAST(min(hops) AS INTEGER) AS hops, CAST(count(DISTINCT seed) AS BIGINT) AS seeds
FROM walk WHERE hops >= 1 AND node NOT IN (SELECT seed FROM seeds)
GROUP BY node
