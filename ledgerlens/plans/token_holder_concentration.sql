-- Per token: positive holders, the Herfindahl-Hirschman index of their
-- shares, and the percentage held by the ten largest and by the largest.
WITH legs AS (
  SELECT blockchain, lower(contract_address) AS c, lower("to") AS holder, CAST(value AS DOUBLE) AS amount
  FROM erc20_transfers WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND value IS NOT NULL
  UNION ALL
  SELECT blockchain, lower(contract_address), lower("from"), -CAST(value AS DOUBLE)
  FROM erc20_transfers WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND value IS NOT NULL
), bal AS (
  SELECT blockchain, c, holder, sum(amount) AS b FROM legs
  WHERE holder IS NOT NULL AND holder <> '0x0000000000000000000000000000000000000000' GROUP BY 1, 2, 3
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY blockchain, c ORDER BY b DESC, holder) AS rk FROM bal WHERE b > 0
)
SELECT blockchain, c AS contract_address, CAST(count(*) AS BIGINT) AS holders,
  sum(b * b) / (sum(b) * sum(b)) AS hhi,
  sum(CASE WHEN rk <= 10 THEN b ELSE 0 END) * 100.0 / sum(b) AS top_share_pct,
  max(b) * 100.0 / sum(b) AS largest_share_pct
FROM pos GROUP BY 1, 2
