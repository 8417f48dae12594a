-- New base senders per calendar month for first-seen days in the last 365
-- days up to yesterday.
WITH firsts AS (
  SELECT lower("from") AS address, min(block_time) AS first_time
  FROM evm_transactions
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  GROUP BY 1
)
SELECT CAST(date_trunc('month', date_trunc('day', first_time)) AS TIMESTAMP) AS month, CAST(count(*) AS BIGINT) AS monthly_new_users
FROM firsts
WHERE date_trunc('day', first_time) BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' - INTERVAL 365 DAY
                                       AND TIMESTAMPTZ '2024-01-30 00:00:00+00' - INTERVAL 1 DAY
GROUP BY 1
