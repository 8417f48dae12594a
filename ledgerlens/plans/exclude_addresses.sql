-- Base token transfers, one delivery each (the earliest arrival), whose
-- sending wallet is known and not on the default exclusion list.
WITH tt AS (
  SELECT DISTINCT ON (blockchain, tx_hash, evt_index) *
  FROM evm_token_transfers
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  ORDER BY blockchain, tx_hash, evt_index, ingested_at
)
SELECT blockchain, tx_hash, evt_index, lower(tx_from) AS tx_from, symbol, amount_usd, CAST(block_time AS TIMESTAMP) AS block_time
FROM tt
WHERE tx_from IS NOT NULL
  AND lower(tx_from) NOT IN ('0x3304e22ddaa22bcdc5fca2269b418046ae7b566a', 'address2', 'address3')
