-- Daily count, USD volume and distinct senders of transfers above one million USD.
WITH tt AS (
  SELECT DISTINCT ON (blockchain, tx_hash, evt_index) * FROM evm_token_transfers
  WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' ORDER BY blockchain, tx_hash, evt_index, ingested_at
)
SELECT blockchain, CAST(date_trunc('day', block_time) AS TIMESTAMP) AS day, symbol, CAST(count(*) AS BIGINT) AS transfers,
  sum(amount_usd) AS volume_usd, CAST(count(DISTINCT lower(tx_from)) AS BIGINT) AS distinct_senders
FROM tt WHERE amount_usd > 1000000 GROUP BY 1, 2, 3
