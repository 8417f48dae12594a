-- Gas units / 1e18 on base over five trailing periods ("Previous 24 Hours"
-- spans the last 48 hours), over distinct rows; empty periods are absent.
WITH g AS (
  SELECT DISTINCT * FROM gas_fees
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), periods(time_period, len, rk) AS (
  VALUES ('Last 24 Hours', INTERVAL 24 HOUR, 1), ('Previous 24 Hours', INTERVAL 48 HOUR, 2),
         ('Last 30 Days', INTERVAL 30 DAY, 3), ('Last 60 Days', INTERVAL 60 DAY, 4), ('Last 90 Days', INTERVAL 90 DAY, 5)
)
SELECT p.time_period, sum(g.gas_used) / 1e18 AS total_gas_used_eth
FROM periods p JOIN g ON g.block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - p.len
GROUP BY p.time_period, p.rk ORDER BY p.rk
