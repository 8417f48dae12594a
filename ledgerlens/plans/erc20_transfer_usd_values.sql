-- Every ERC-20 transfer with a value, at the token's latest price at or before it.
WITH transfers AS (
  SELECT blockchain, evt_tx_hash, evt_index, evt_block_time, lower(contract_address) AS contract_address,
         lower("from") AS "from", lower("to") AS "to", CAST(value AS DOUBLE) AS value
  FROM erc20_transfers WHERE value IS NOT NULL AND evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), prices AS (
  SELECT blockchain, lower(contract_address) AS contract_address, minute, max(price) AS price
  FROM minute_prices WHERE minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY ALL
), units AS (
  SELECT blockchain, lower(contract_address) AS contract_address, min(decimals) AS decimals FROM token_metadata GROUP BY ALL
)
SELECT t.blockchain, evt_tx_hash, evt_index, CAST(evt_block_time AS TIMESTAMP) AS evt_block_time, t.contract_address, "from", "to",
  value / power(10.0, coalesce(decimals, 18)) AS amount, price, CAST(minute AS TIMESTAMP) AS price_minute,
  value / power(10.0, coalesce(decimals, 18)) * price AS amount_usd
FROM transfers t
ASOF LEFT JOIN prices p ON t.blockchain = p.blockchain AND t.contract_address = p.contract_address AND t.evt_block_time >= p.minute
LEFT JOIN units u ON t.blockchain = u.blockchain AND t.contract_address = u.contract_address
