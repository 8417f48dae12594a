-- Earliest time each address is tainted by time-ordered token transfers from
-- sybil-suspect wallets, and the sender that passed it.
WITH RECURSIVE hubs AS (SELECT DISTINCT CASE WHEN blockchain = 'solana' THEN address ELSE lower(address) END AS address FROM address_labels WHERE lower(trim(category)) IN ('cex', 'bridge', 'dex', 'mev_bot', 'token')),
seeds AS (SELECT DISTINCT CASE WHEN blockchain = 'solana' THEN address ELSE lower(address) END AS seed FROM address_labels WHERE lower(trim(category)) = 'sybil_suspect'),
tt AS (
  SELECT DISTINCT lower("from") AS a, lower("to") AS b, block_time AS t FROM evm_token_transfers
  WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL AND "to" IS NOT NULL AND lower("to") NOT IN (SELECT address FROM hubs)
),
reach(node, tt_at) AS (
  SELECT seed, TIMESTAMPTZ '1970-01-01 00:00:00+00' FROM seeds
  UNION
  SELECT tt.b, tt.t FROM reach r JOIN tt ON tt.a = r.node AND tt.t >= r.tt_at
),
first_ AS (SELECT node, min(tt_at) AS tt_at FROM reach WHERE node NOT IN (SELECT seed FROM seeds) GROUP BY node),
tainted AS (SELECT node, tt_at FROM first_ UNION ALL SELECT seed, TIMESTAMPTZ '1970-01-01 00:00:00+00' FROM seeds)
SELECT f.node AS address, CAST(f.tt_at AS TIMESTAMP) AS tainted_at, min(tt.a) AS via
FROM first_ f JOIN tt ON tt.b = f.node AND tt.t = f.tt_at JOIN tainted s ON s.node = tt.a AND s.tt_at <= tt.t
GROUP BY f.node, f.tt_at
