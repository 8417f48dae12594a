-- The ten largest positive holders per token and their share of positive balances.
WITH legs AS (
  SELECT blockchain, lower(contract_address) AS c, lower("to") AS holder, CAST(value AS DOUBLE) AS amount
  FROM erc20_transfers WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND value IS NOT NULL
  UNION ALL
  SELECT blockchain, lower(contract_address), lower("from"), -CAST(value AS DOUBLE)
  FROM erc20_transfers WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND value IS NOT NULL
), bal AS (
  SELECT blockchain, c, holder, sum(amount) AS b FROM legs WHERE holder IS NOT NULL AND holder <> '0x0000000000000000000000000000000000000000' GROUP BY 1, 2, 3
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY blockchain, c ORDER BY b DESC, holder) AS rk,
         sum(b) OVER (PARTITION BY blockchain, c) AS tot
  FROM bal WHERE b > 0
)
SELECT blockchain, c AS contract_address, CAST(rk AS INTEGER) AS rank, holder, b AS balance, b * 100.0 / tot AS share_pct
FROM pos WHERE rk <= 10
