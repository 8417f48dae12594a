-- Daily minted, burned and cumulative net supply per token.
WITH d AS (
  SELECT lower(contract_address) AS contract_address, date_trunc('day', evt_block_time) AS day,
    coalesce(sum(CAST(value AS DOUBLE)) FILTER (WHERE lower("from") = '0x0000000000000000000000000000000000000000'), 0) AS minted,
    coalesce(sum(CAST(value AS DOUBLE)) FILTER (WHERE lower("to") = '0x0000000000000000000000000000000000000000'), 0) AS burned
  FROM erc20_transfers
  WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND (lower("from") = '0x0000000000000000000000000000000000000000' OR lower("to") = '0x0000000000000000000000000000000000000000')
  GROUP BY 1, 2
)
SELECT contract_address, CAST(day AS TIMESTAMP) AS day, minted, burned,
  sum(minted - burned) OVER (PARTITION BY contract_address ORDER BY day ROWS UNBOUNDED PRECEDING) AS supply
FROM d
