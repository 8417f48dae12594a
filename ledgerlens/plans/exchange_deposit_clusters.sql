-- Deposit wallets (USD sent to one exchange wallet >= 80% of USD received)
-- grouped by the exchange wallet they send the most to.
WITH tt AS (
  SELECT lower("from") AS src, lower("to") AS dst, blockchain, amount_usd FROM (
    SELECT DISTINCT ON (blockchain, tx_hash, evt_index) *
    FROM evm_token_transfers WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
    ORDER BY blockchain, tx_hash, evt_index, ingested_at
  ) WHERE amount_usd IS NOT NULL AND "from" IS NOT NULL AND "to" IS NOT NULL AND lower("from") <> lower("to")
), ex AS (
  SELECT DISTINCT lower(address) AS address FROM address_labels WHERE lower(trim(category)) = 'cex'
), inflow AS (
  SELECT blockchain, dst AS address, sum(amount_usd) AS inflow_usd FROM tt
  WHERE dst NOT IN (SELECT address FROM ex) GROUP BY 1, 2
), per AS (
  SELECT blockchain, src AS address, dst AS exchange, sum(amount_usd) AS usd FROM tt
  WHERE dst IN (SELECT address FROM ex) GROUP BY 1, 2, 3
), best AS (
  SELECT blockchain, address, exchange, usd FROM (
    SELECT *, row_number() OVER (PARTITION BY blockchain, address ORDER BY usd DESC, exchange) AS rn FROM per
  ) WHERE rn = 1
), dep AS (
  SELECT b.blockchain, b.exchange, b.usd, i.inflow_usd FROM best b JOIN inflow i USING (blockchain, address)
  WHERE i.inflow_usd > 0 AND b.usd >= 0.8 * i.inflow_usd
), names AS (
  SELECT lower(address) AS address, min(name) AS name FROM address_labels WHERE lower(trim(category)) = 'cex' GROUP BY 1
)
SELECT d.blockchain, d.exchange AS exchange_address, n.name AS exchange_name, CAST(count(*) AS BIGINT) AS deposit_wallets,
  sum(d.usd) AS forwarded_usd, sum(d.inflow_usd) AS deposit_inflow_usd
FROM dep d LEFT JOIN names n ON n.address = d.exchange
GROUP BY d.blockchain, d.exchange, n.name
