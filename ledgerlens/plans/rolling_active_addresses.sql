-- Distinct senders per chain over the 7 and 30 days that end with each day, every window counted anew.
WITH days AS (
  SELECT DISTINCT blockchain, lower("from") AS sender, CAST(block_time AS DATE) AS d FROM evm_transactions
  WHERE "from" IS NOT NULL AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), calendar AS (
  SELECT blockchain, CAST(unnest(generate_series(min(d), DATE '2024-01-30', INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY 1
)
SELECT c.blockchain, CAST(c.day AS TIMESTAMP) AS day,
  count(DISTINCT CASE WHEN d > c.day - 7 THEN sender END) AS active_7d, count(DISTINCT sender) AS active_30d
FROM calendar c LEFT JOIN days a ON a.blockchain = c.blockchain AND d <= c.day AND d > c.day - 30
GROUP BY 1, 2
