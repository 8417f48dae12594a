-- Per day of the last year up to yesterday's midnight: new-user, old-user and
-- total transactions, activity rows times all rows of the wallet-day.
WITH tx AS (
  SELECT lower("from") AS sender, block_time FROM evm_transactions WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), firsts AS (SELECT sender, min(block_time) AS first_time FROM tx GROUP BY 1),
wd AS (
  SELECT date_trunc('day', t.block_time) AS day, t.sender, count(*) AS m, min(f.first_time) AS first_time,
    count(*) FILTER (WHERE t.block_time BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' - INTERVAL 365 DAY AND TIMESTAMPTZ '2024-01-29 00:00:00+00') AS n
  FROM tx t JOIN firsts f ON f.sender = t.sender
  GROUP BY 1, 2
  HAVING n > 0
)
SELECT CAST(day AS TIMESTAMP) AS day,
  CAST(sum(CASE WHEN first_time >= day - INTERVAL 7 DAY THEN n * m ELSE 0 END) AS BIGINT) AS new_user_transactions,
  CAST(sum(CASE WHEN first_time >= day - INTERVAL 7 DAY THEN 0 ELSE n * m END) AS BIGINT) AS old_user_transactions,
  CAST(sum(n * m) AS BIGINT) AS daily_transactions
FROM wd GROUP BY 1
