-- Day-over-day percentage change of daily new senders on base, rounded half
-- away from zero to 2 places.
WITH daily AS (
  SELECT date_trunc('day', first_time) AS day, count(*) AS n
  FROM (
    SELECT lower("from") AS address, min(block_time) AS first_time FROM evm_transactions
    WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY 1
  ) GROUP BY 1
), w AS (SELECT day, n, lag(n, 1) OVER (ORDER BY day) AS p FROM daily)
SELECT CAST(day AS TIMESTAMP) AS day, CAST(n AS BIGINT) AS new_addresses,
  CASE WHEN p > 0 THEN sign(n - p) * ((20000 * abs(n - p) + p) // (2 * p)) / 100.0 END AS growth_rate
FROM w
