-- Daily USD into and out of labelled exchange wallets per chain.
WITH tt AS (
  SELECT DISTINCT ON (blockchain, tx_hash, evt_index) * FROM evm_token_transfers
  WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' ORDER BY blockchain, tx_hash, evt_index, ingested_at
), ex AS (
  SELECT DISTINCT CASE WHEN blockchain = 'solana' THEN address ELSE lower(address) END AS address
  FROM address_labels WHERE lower(trim(category)) = 'cex'
), legs AS (
  SELECT blockchain, date_trunc('day', block_time) AS day, lower("to") AS address, amount_usd AS i, 0.0 AS o FROM tt WHERE amount_usd IS NOT NULL
  UNION ALL
  SELECT blockchain, date_trunc('day', block_time), lower("from"), 0.0, amount_usd FROM tt WHERE amount_usd IS NOT NULL
)
SELECT blockchain, CAST(day AS TIMESTAMP) AS day, address, sum(i) AS inflow_usd, sum(o) AS outflow_usd, sum(i) - sum(o) AS net_usd
FROM legs WHERE address IN (SELECT address FROM ex) GROUP BY 1, 2, 3
