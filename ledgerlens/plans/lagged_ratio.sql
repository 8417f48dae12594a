-- Daily distinct senders on base as a percentage of the value 7 rows earlier,
-- rounded half away from zero to 2 places.
WITH daily AS (
  SELECT date_trunc('day', block_time) AS day, count(DISTINCT lower("from")) AS a
  FROM evm_transactions
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL
  GROUP BY 1
), w AS (SELECT day, a, lag(a, 7) OVER (ORDER BY day) AS p FROM daily)
SELECT CAST(day AS TIMESTAMP) AS day, CAST(a AS BIGINT) AS active_addresses,
  CASE WHEN p > 0 THEN ((20000 * a + p) // (2 * p)) / 100.0 END AS lagged_ratio
FROM w
