-- Large recent base token transfers with balances keyed by token contract.
WITH tt AS (
  SELECT DISTINCT ON (tx_hash, evt_index) *
  FROM evm_token_transfers
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  ORDER BY tx_hash, evt_index, ingested_at
), totals AS (
  SELECT lower(tx_from) AS wallet, lower(contract_address) AS token,
         sum(CASE WHEN block_time < TIMESTAMPTZ '2024-01-30 00:00:00+00' THEN coalesce(amount_usd, 0) ELSE 0 END) AS before_balance,
         sum(coalesce(amount_usd, 0)) AS total
  FROM tt GROUP BY 1, 2
)
SELECT t.tx_hash AS transaction_hash, lower(t.tx_from) AS wallet_address, lower(t.tx_to) AS destination_address,
       t.amount_usd AS transaction_amount_usd, lower(t.contract_address) AS token_address, t.symbol AS token,
       b.before_balance, b.total - t.amount_usd AS after_balance, CAST(t.block_time AS TIMESTAMP) AS datetime
FROM tt t JOIN totals b ON lower(t.tx_from) = b.wallet AND lower(t.contract_address) = b.token
WHERE t.block_time >= TIMESTAMPTZ '2024-01-29 00:00:00+00' AND t.amount_usd > 1000000
  AND lower(t.tx_from) NOT IN ('0x3304e22ddaa22bcdc5fca2269b418046ae7b566a', 'address2', 'address3')
ORDER BY t.amount_usd DESC
