-- Token prices at, 1 hour after and 24 hours after each transfer above one million dollars.
WITH large AS (
  SELECT blockchain, tx_hash, evt_index, block_time, lower(contract_address) AS contract_address, amount_usd, lower("to") AS receiver
  FROM evm_token_transfers WHERE amount_usd > 1000000 AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY blockchain, tx_hash, evt_index ORDER BY ingested_at) = 1
), prices AS (
  SELECT blockchain, lower(contract_address) AS contract_address, minute, max(price) AS price
  FROM minute_prices WHERE minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY ALL
), moments AS (
  SELECT *, block_time + INTERVAL 1 HOUR AS hour_later, block_time + INTERVAL 24 HOUR AS day_later FROM large
), priced AS (
  SELECT m.*, a.price AS price_before,
    CASE WHEN hour_later <= TIMESTAMPTZ '2024-01-30 18:00:00+00' THEN b.price END AS price_1h,
    CASE WHEN day_later <= TIMESTAMPTZ '2024-01-30 18:00:00+00' THEN c.price END AS price_24h
  FROM moments m
  ASOF LEFT JOIN prices a ON a.blockchain = m.blockchain AND a.contract_address = m.contract_address AND m.block_time >= a.minute
  ASOF LEFT JOIN prices b ON b.blockchain = m.blockchain AND b.contract_address = m.contract_address AND m.hour_later >= b.minute
  ASOF LEFT JOIN prices c ON c.blockchain = m.blockchain AND c.contract_address = m.contract_address AND m.day_later >= c.minute
)
SELECT blockchain, tx_hash, evt_index, CAST(block_time AS TIMESTAMP) AS block_time, contract_address, amount_usd,
  receiver IN (SELECT lower(address) FROM address_labels WHERE lower(trim(category)) = 'cex' AND address IS NOT NULL) AS to_exchange, price_before,
  100 * (price_1h / nullif(price_before, 0) - 1) AS change_1h_pct, 100 * (price_24h / nullif(price_before, 0) - 1) AS change_24h_pct
FROM priced
