-- Net raw balance per chain, token and holder from transfer rows with a value.
WITH legs AS (
  SELECT blockchain, lower(contract_address) AS contract_address, lower("to") AS holder, CAST(value AS DOUBLE) AS amount, 1 AS i, 0 AS o
  FROM erc20_transfers WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND value IS NOT NULL
  UNION ALL
  SELECT blockchain, lower(contract_address), lower("from"), -CAST(value AS DOUBLE), 0, 1
  FROM erc20_transfers WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND value IS NOT NULL
)
SELECT blockchain, contract_address, holder, sum(amount) AS balance, CAST(sum(i) AS BIGINT) AS transfers_in, CAST(sum(o) AS BIGINT) AS transfers_out
FROM legs WHERE holder IS NOT NULL AND holder <> '0x0000000000000000000000000000000000000000'
GROUP BY 1, 2, 3
