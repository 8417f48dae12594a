-- Running USD totals per base wallet and symbol over distinct transfers up to the reporting instant.
WITH tt AS (
  SELECT DISTINCT ON (tx_hash, evt_index) * FROM evm_token_transfers
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' ORDER BY tx_hash, evt_index, ingested_at
)
SELECT lower(tx_from) AS wallet_address, symbol AS token, sum(amount_usd) AS total_usd, CAST(count(*) AS BIGINT) AS transfers,
  CAST(max(block_time) AS TIMESTAMP) AS last_time
FROM tt GROUP BY 1, 2
