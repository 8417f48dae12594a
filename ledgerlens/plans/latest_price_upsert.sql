-- Latest price per token and chain: latest minute, higher price on ties, with that row's symbol.
SELECT contract_address, blockchain, symbol, price, CAST(minute AS TIMESTAMP) AS minute FROM (
  SELECT lower(contract_address) AS contract_address, blockchain, symbol, price, minute,
         row_number() OVER (PARTITION BY lower(contract_address), blockchain ORDER BY minute DESC, price DESC, symbol DESC NULLS LAST) AS rn
  FROM minute_prices WHERE minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
) WHERE rn = 1
