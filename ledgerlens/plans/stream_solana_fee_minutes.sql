-- Solana transactions, failures and fees per minute over the whole feed, each transaction once.
SELECT CAST(date_trunc('minute', block_time) AS TIMESTAMP) AS minute, CAST(count(*) AS BIGINT) AS transactions,
  CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failed, CAST(sum(fee) AS BIGINT) AS fee_lamports,
  sum(fee) / 1e9 AS fee_sol
FROM (SELECT DISTINCT ON (id) * FROM solana_transactions ORDER BY id, block_time)
GROUP BY 1
