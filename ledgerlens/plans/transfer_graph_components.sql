-- Connected components of the native-transfer graph without hubs, named by
-- their smallest address.
WITH RECURSIVE hubs AS (SELECT DISTINCT CASE WHEN blockchain = 'solana' THEN address ELSE lower(address) END AS address FROM address_labels WHERE lower(trim(category)) IN ('cex', 'bridge', 'dex', 'mev_bot', 'token')),
e AS (
  SELECT DISTINCT lower("from") AS a, lower("to") AS b FROM native_transfers
  WHERE tx_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL AND "to" IS NOT NULL AND TRY_CAST(value AS HUGEINT) > 0
    AND lower("from") <> lower("to") AND lower("from") NOT IN (SELECT address FROM hubs) AND lower("to") NOT IN (SELECT address FROM hubs)
),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(v, w) AS (
  SELECT a, a FROM u
  UNION
  SELECT r.v, u.b FROM reach r JOIN u ON u.a = r.w
),
comp AS (SELECT v, min(w) AS component_id FROM reach GROUP BY v)
SELECT v AS address, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size FROM comp
