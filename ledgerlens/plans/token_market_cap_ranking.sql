-- The 100 tokens with the largest market cap from latest price, supply and decimals.
WITH lp AS (
  SELECT c, price, symbol FROM (
    SELECT lower(contract_address) AS c, price, symbol,
           row_number() OVER (PARTITION BY lower(contract_address) ORDER BY minute DESC, price DESC, symbol DESC) AS rn
    FROM latest_prices WHERE minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  ) WHERE rn = 1
), sup AS (
  SELECT c, coalesce(sum(d), 1e18) AS total_supply FROM (
    SELECT lower(contract_address) AS c, CAST(value AS DOUBLE) AS d FROM erc20_transfers WHERE lower("from") = '0x0000000000000000000000000000000000000000' AND evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
    UNION ALL
    SELECT lower(contract_address), -CAST(value AS DOUBLE) FROM erc20_transfers WHERE lower("to") = '0x0000000000000000000000000000000000000000' AND evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  ) GROUP BY 1
), md AS (SELECT lower(contract_address) AS c, min(decimals) AS decimals FROM token_metadata GROUP BY 1),
r AS (
  SELECT lp.c, lp.symbol, lp.price, sup.total_supply, CAST(coalesce(md.decimals, 18) AS INTEGER) AS decimals_used,
         lp.price * abs(sup.total_supply) / pow(10, coalesce(md.decimals, 18)) AS market_cap_usd
  FROM lp JOIN sup ON sup.c = lp.c LEFT JOIN md ON md.c = lp.c
)
SELECT CAST(row_number() OVER (ORDER BY market_cap_usd DESC, c) AS INTEGER) AS rank, c AS contract_address, symbol, price,
  total_supply, decimals_used, market_cap_usd
FROM r ORDER BY market_cap_usd DESC, c LIMIT 100
