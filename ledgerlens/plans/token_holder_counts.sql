-- Holders with positive and negative balances per token, and transfers with a value.
WITH legs AS (
  SELECT blockchain, lower(contract_address) AS c, lower("to") AS holder, CAST(value AS DOUBLE) AS amount
  FROM erc20_transfers WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND value IS NOT NULL
  UNION ALL
  SELECT blockchain, lower(contract_address), lower("from"), -CAST(value AS DOUBLE)
  FROM erc20_transfers WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND value IS NOT NULL
), bal AS (
  SELECT blockchain, c, holder, sum(amount) AS b FROM legs WHERE holder IS NOT NULL AND holder <> '0x0000000000000000000000000000000000000000' GROUP BY 1, 2, 3
), hc AS (
  SELECT blockchain, c, count(*) FILTER (WHERE b > 0) AS holders, count(*) FILTER (WHERE b < 0) AS neg FROM bal GROUP BY 1, 2
), tk AS (
  SELECT blockchain, lower(contract_address) AS c, count(value) AS transfers FROM erc20_transfers WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY 1, 2
)
SELECT tk.blockchain, tk.c AS contract_address, CAST(coalesce(hc.holders, 0) AS BIGINT) AS holders,
  CAST(coalesce(hc.neg, 0) AS BIGINT) AS negative_holders, CAST(tk.transfers AS BIGINT) AS transfers
FROM tk LEFT JOIN hc ON hc.blockchain = tk.blockchain AND hc.c = tk.c
