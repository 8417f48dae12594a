-- Gas and fees per chain and minute over distinct rows of the whole feed.
SELECT blockchain, CAST(date_trunc('minute', block_time) AS TIMESTAMP) AS minute, CAST(count(*) AS BIGINT) AS transactions,
  CAST(sum(gas_used) AS BIGINT) AS gas_used, sum(tx_fee) AS fee
FROM (SELECT DISTINCT * FROM gas_fees) GROUP BY 1, 2
