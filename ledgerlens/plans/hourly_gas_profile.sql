-- Gas by UTC hour of day per chain over the last 30 days.
SELECT blockchain, CAST(hour(block_time) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS transactions,
  CAST(sum(gas_used) AS BIGINT) AS gas_used, avg(gas_price) / 1e9 AS avg_gas_price_gwei, sum(tx_fee_usd) AS fee_usd
FROM (SELECT DISTINCT * FROM gas_fees WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 30 DAY)
GROUP BY 1, 2
