-- Daily new senders on base over all history with their 7-row trailing mean,
-- rounded half away from zero.
WITH daily AS (
  SELECT date_trunc('day', first_time) AS day, count(*) AS n
  FROM (
    SELECT lower("from") AS address, min(block_time) AS first_time FROM evm_transactions
    WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY 1
  ) GROUP BY 1
), w AS (
  SELECT day, n,
    sum(n) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(n) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7
  FROM daily
)
SELECT CAST(day AS TIMESTAMP) AS day, CAST(n AS BIGINT) AS new_addresses,
  CAST((2 * s7 + c7) // (2 * c7) AS DOUBLE) AS moving_average
FROM w
