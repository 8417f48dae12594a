-- Daily active and first-time Solana signers.
WITH s AS (SELECT DISTINCT * FROM solana_transactions WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'),
f AS (SELECT date_trunc('day', min(block_time)) AS day FROM s GROUP BY signer),
n AS (SELECT day, count(*) AS new_signers FROM f GROUP BY 1)
SELECT CAST(date_trunc('day', s.block_time) AS TIMESTAMP) AS day, CAST(count(DISTINCT s.signer) AS BIGINT) AS active_signers,
  CAST(coalesce(max(n.new_signers), 0) AS BIGINT) AS new_signers, CAST(count(*) AS BIGINT) AS transactions
FROM s LEFT JOIN n ON n.day = date_trunc('day', s.block_time)
GROUP BY 1
