-- Gas per UTC day on base over distinct transactions, in units, /1e9 and /1e18.
SELECT CAST(date_trunc('day', block_time) AS TIMESTAMP) AS day, CAST(sum(gas_used) AS BIGINT) AS gas_used,
       sum(gas_used) / 1e9 AS gas_used_gwei, sum(gas_used) / 1e18 AS gas_used_eth
FROM (SELECT DISTINCT * FROM evm_transactions
      WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00')
GROUP BY 1
