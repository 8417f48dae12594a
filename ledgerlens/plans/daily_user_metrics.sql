-- Daily new addresses, user-age transaction counts (activity rows times all rows of the wallet-day), activity, gas, retention and growth on base.
WITH tx AS (
  SELECT lower("from") AS sender, block_time, gas_used FROM evm_transactions
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), firsts AS (
  SELECT sender, min(block_time) AS first_time FROM tx GROUP BY 1
), new_by_day AS (
  SELECT date_trunc('day', first_time) AS day, count(*) AS new_addresses FROM firsts GROUP BY 1
), wallet_day AS (
  SELECT date_trunc('day', t.block_time) AS day, t.sender, sum(t.gas_used) AS gas, count(*) AS m,
         count(*) FILTER (WHERE t.block_time >= TIMESTAMPTZ '2024-01-30 00:00:00+00' - INTERVAL 365 DAY AND t.block_time <= TIMESTAMPTZ '2024-01-30 00:00:00+00' - INTERVAL 1 DAY) AS n,
         min(f.first_time) AS first_time
  FROM tx t JOIN firsts f ON t.sender = f.sender
  GROUP BY 1, 2
  HAVING n > 0
), daily AS (
  SELECT day,
    sum(CASE WHEN first_time >= day - INTERVAL 7 DAY THEN n * m ELSE 0 END) AS new_tx,
    sum(CASE WHEN first_time >= day - INTERVAL 7 DAY THEN 0 ELSE n * m END) AS old_tx,
    sum(n * m) AS total_tx, count(*) AS active, sum(gas) AS gas
  FROM wallet_day GROUP BY day
), joined AS (
  SELECT n.day, n.new_addresses, d.new_tx, d.old_tx, d.total_tx, d.active, d.gas
  FROM new_by_day n JOIN daily d ON n.day = d.day
  WHERE n.day BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' - INTERVAL 365 DAY
                  AND TIMESTAMPTZ '2024-01-30 00:00:00+00' - INTERVAL 1 DAY
), windowed AS (
  SELECT *,
    sum(new_addresses) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(new_addresses) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
    lag(active, 7) OVER (ORDER BY day) AS active_7,
    lag(new_addresses, 1) OVER (ORDER BY day) AS new_1
  FROM joined
)
SELECT CAST(day AS TIMESTAMP) AS day,
  CAST(new_addresses AS BIGINT) AS new_addresses,
  CAST((2 * s7 + c7) // (2 * c7) AS DOUBLE) AS new_address_avg_7d,
  CAST(new_tx AS BIGINT) AS new_user_transactions,
  CAST(old_tx AS BIGINT) AS old_user_transactions,
  CAST(total_tx AS BIGINT) AS daily_transactions,
  CAST(active AS BIGINT) AS daily_active_addresses,
  CAST(gas AS BIGINT) AS daily_gas_used,
  gas / 1e9 AS daily_gas_used_gwei,
  gas / 1e18 AS daily_gas_used_eth,
  CASE WHEN active_7 > 0 THEN ((20000 * active + active_7) // (2 * active_7)) / 100.0 END AS retention_rate_7d,
  CASE WHEN new_1 > 0 THEN sign(new_addresses - new_1) * ((20000 * abs(new_addresses - new_1) + new_1) // (2 * new_1)) / 100.0 END AS daily_growth_rate
FROM windowed
ORDER BY day DESC
