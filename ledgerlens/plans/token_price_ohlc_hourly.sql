-- Hourly open, high, low and close per token.
SELECT lower(contract_address) AS contract_address, blockchain, CAST(date_trunc('hour', minute) AS TIMESTAMP) AS hour,
  arg_min(price, (minute, price)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (minute, price)) AS close,
  CAST(count(*) AS BIGINT) AS samples
FROM minute_prices WHERE minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
GROUP BY 1, 2, 3
