-- The 1,000 latest Solana transfers above one million USD since yesterday's
-- midnight, ties to the smaller id and instruction index.
WITH s AS (
  SELECT DISTINCT ON (tx_id, instruction_index) *
  FROM solana_token_transfers
  WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  ORDER BY tx_id, instruction_index, ingested_at
)
SELECT tx_id AS transaction_hash, from_owner, to_owner, symbol AS token, amount_usd, CAST(block_time AS TIMESTAMP) AS block_time
FROM s
WHERE block_time >= TIMESTAMPTZ '2024-01-29 00:00:00+00' AND amount_usd > 1000000
ORDER BY block_time DESC, tx_id COLLATE "C", instruction_index
LIMIT 1000
