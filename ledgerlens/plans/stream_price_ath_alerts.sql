-- Minute prices at least 10% above the token's highest earlier price.
WITH p AS (
  SELECT lower(contract_address) AS contract_address, blockchain, minute, price,
         max(price) OVER (PARTITION BY lower(contract_address), blockchain ORDER BY minute, price
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high
  FROM minute_prices
)
SELECT contract_address, blockchain, CAST(minute AS TIMESTAMP) AS minute, price, previous_high
FROM p WHERE previous_high IS NOT NULL AND price >= 1.1 * previous_high
