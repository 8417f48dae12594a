-- Net minted raw supply per token over all chains: mints from the zero
-- address minus burns to it; 1e18 when every value is NULL.
WITH d AS (
  SELECT lower(contract_address) AS contract_address, CAST(value AS DOUBLE) AS delta
  FROM erc20_transfers WHERE lower("from") = '0x0000000000000000000000000000000000000000'
  UNION ALL
  SELECT lower(contract_address), -CAST(value AS DOUBLE)
  FROM erc20_transfers WHERE lower("to") = '0x0000000000000000000000000000000000000000'
)
SELECT contract_address, coalesce(sum(delta), 1e18) AS total_supply FROM d GROUP BY 1
