-- USD sent per base wallet and symbol before today's midnight and in total.
WITH tt AS (
  SELECT DISTINCT ON (tx_hash, evt_index) *
  FROM evm_token_transfers
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  ORDER BY tx_hash, evt_index, ingested_at
)
SELECT lower(tx_from) AS wallet_address, symbol AS token,
       sum(CASE WHEN block_time < TIMESTAMPTZ '2024-01-30 00:00:00+00' THEN coalesce(amount_usd, 0) ELSE 0 END) AS before_balance,
       sum(coalesce(amount_usd, 0)) AS total
FROM tt GROUP BY 1, 2
