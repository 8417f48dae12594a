-- What every wallet holds over all chains, at each token's latest price.
WITH legs AS (
  SELECT blockchain, lower(contract_address) AS token, lower("to") AS address, CAST(value AS DOUBLE) AS amount FROM erc20_transfers
  WHERE value IS NOT NULL AND evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  UNION ALL
  SELECT blockchain, lower(contract_address), lower("from"), -CAST(value AS DOUBLE) FROM erc20_transfers
  WHERE value IS NOT NULL AND evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), held AS (
  SELECT blockchain, token, address, sum(amount) AS balance FROM legs
  WHERE address IS NOT NULL AND address <> '0x0000000000000000000000000000000000000000'
  GROUP BY ALL HAVING sum(amount) > 1e-9 * coalesce(sum(amount) FILTER (amount > 0), 0)
), quotes AS (
  SELECT blockchain, lower(contract_address) AS token, price FROM latest_prices WHERE minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY blockchain, lower(contract_address) ORDER BY minute DESC, price DESC NULLS LAST) = 1
), units AS (
  SELECT blockchain, lower(contract_address) AS token, min(decimals) AS decimals FROM token_metadata GROUP BY ALL
), valued AS (
  SELECT address, balance / power(10.0, coalesce(decimals, 18)) * price AS usd
  FROM held LEFT JOIN quotes USING (blockchain, token) LEFT JOIN units USING (blockchain, token)
)
SELECT address, count(*) AS tokens_held, count(*) - count(usd) AS unpriced_tokens, coalesce(sum(usd), 0) AS portfolio_usd,
  100 * max(usd) / nullif(coalesce(sum(usd), 0), 0) AS largest_share_pct
FROM valued GROUP BY address
