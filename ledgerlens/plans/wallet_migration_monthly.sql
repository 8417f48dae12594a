-- Wallets by their status in one month and in the next, over every wallet and month.
WITH txs AS (
  SELECT lower("from") AS wallet, date_trunc('month', block_time AT TIME ZONE 'UTC') AS month, blockchain FROM evm_transactions
  WHERE "from" IS NOT NULL AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY block_time) = 1
), homes AS (
  SELECT wallet, month, blockchain FROM txs GROUP BY wallet, month, blockchain
  QUALIFY row_number() OVER (PARTITION BY wallet, month ORDER BY count(*) DESC, blockchain) = 1
), months AS (
  SELECT unnest(generate_series((SELECT min(month) FROM homes), TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS month
), firsts AS (
  SELECT wallet, min(month) AS first FROM homes GROUP BY wallet
), statuses AS (
  SELECT f.wallet, m.month, coalesce(h.blockchain, CASE WHEN f.first < m.month THEN 'inactive' ELSE 'new' END) AS status
  FROM firsts f CROSS JOIN months m LEFT JOIN homes h ON h.wallet = f.wallet AND h.month = m.month
), moves AS (
  SELECT month, coalesce(lag(status) OVER (PARTITION BY wallet ORDER BY month), 'new') AS from_status, status AS to_status FROM statuses
)
SELECT month, from_status, to_status, count(*) AS wallets FROM moves
WHERE NOT (from_status = to_status AND to_status IN ('new', 'inactive')) GROUP BY ALL
