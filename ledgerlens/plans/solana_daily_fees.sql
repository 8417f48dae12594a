-- Daily Solana transactions, failures, fees in SOL, lower median fee and signers.
SELECT CAST(date_trunc('day', block_time) AS TIMESTAMP) AS day, CAST(count(*) AS BIGINT) AS transactions,
  CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failed, sum(fee) / 1e9 AS fee_sol,
  CAST(quantile_disc(fee, 0.5) AS BIGINT) AS median_fee_lamports, CAST(count(DISTINCT signer) AS BIGINT) AS distinct_signers
FROM (SELECT DISTINCT * FROM solana_transactions WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00')
GROUP BY 1
