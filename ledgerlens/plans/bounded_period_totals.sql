-- Solana fees in lamports over five periods with a bounded previous 24 hours,
-- over distinct rows, summed exactly, with the rows behind each.
WITH s AS (
  SELECT DISTINCT * FROM solana_transactions WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), periods(time_period, len, fin, rk) AS (
  VALUES ('Last 24 Hours', INTERVAL 24 HOUR, NULL, 1), ('Previous 24 Hours', INTERVAL 48 HOUR, INTERVAL 24 HOUR, 2),
         ('Last 30 Days', INTERVAL 30 DAY, NULL, 3), ('Last 60 Days', INTERVAL 60 DAY, NULL, 4), ('Last 90 Days', INTERVAL 90 DAY, NULL, 5)
)
SELECT p.time_period, CAST(p.rk AS INTEGER) AS order_rank,
  CAST(sum(CAST(s.fee AS HUGEINT)) AS DECIMAL(38,0)) AS total_fee_lamports, CAST(count(*) AS BIGINT) AS "rows"
FROM periods p JOIN s ON s.block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - p.len
  AND (p.fin IS NULL OR s.block_time < TIMESTAMPTZ '2024-01-30 18:00:00+00' - p.fin)
GROUP BY p.time_period, p.rk ORDER BY p.rk
