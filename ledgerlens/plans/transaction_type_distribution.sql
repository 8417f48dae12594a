-- Daily mix of plain sends, contract calls and creations per chain, last 30 days.
WITH t AS (
  SELECT blockchain, date_trunc('day', block_time) AS day,
         CASE WHEN "to" IS NULL THEN 'creation' WHEN method_id IS NULL THEN 'transfer' ELSE 'call' END AS kind
  FROM (SELECT DISTINCT * FROM evm_transactions WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 30 DAY)
)
SELECT blockchain, CAST(day AS TIMESTAMP) AS day, kind, CAST(count(*) AS BIGINT) AS transactions,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY blockchain, day) AS share_pct
FROM t GROUP BY blockchain, day, kind
