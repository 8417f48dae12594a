-- Funders that first-funded at least five wallets, hubs excluded.
WITH f AS (
  SELECT address, funder, t FROM (
    SELECT lower("to") AS address, lower("from") AS funder, tx_block_time AS t,
           row_number() OVER (PARTITION BY lower("to") ORDER BY tx_block_time, tx_hash, trace_index) AS rn
    FROM native_transfers WHERE tx_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "to" IS NOT NULL AND TRY_CAST(value AS HUGEINT) > 0
  ) WHERE rn = 1
)
SELECT funder, CAST(count(*) AS BIGINT) AS wallets, CAST(min(t) AS TIMESTAMP) AS first_funded, CAST(max(t) AS TIMESTAMP) AS last_funded,
  (epoch_us(max(t)) - epoch_us(min(t))) / 3600000000.0 AS span_hours
FROM f WHERE funder IS NOT NULL AND funder NOT IN (SELECT DISTINCT CASE WHEN blockchain = 'solana' THEN address ELSE lower(address) END AS address FROM address_labels WHERE lower(trim(category)) IN ('cex', 'bridge', 'dex', 'mev_bot', 'token'))
GROUP BY funder HAVING count(*) >= 5
