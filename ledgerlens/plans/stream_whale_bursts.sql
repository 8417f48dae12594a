-- Runs of a wallet's transfers less than 30 minutes apart that add up to more than one million dollars.
WITH transfers AS (
  SELECT lower(tx_from) AS wallet, block_time, blockchain || ':' || lower(contract_address) AS token, amount_usd FROM evm_token_transfers
  WHERE amount_usd IS NOT NULL AND tx_from IS NOT NULL AND ingested_at - block_time <= INTERVAL 2 HOUR
  QUALIFY row_number() OVER (PARTITION BY blockchain, tx_hash, evt_index ORDER BY ingested_at) = 1
), starts AS (
  SELECT *, coalesce(block_time - lag(block_time) OVER (PARTITION BY wallet ORDER BY block_time) >= INTERVAL 30 MINUTE, true) AS starts FROM transfers
), bursts AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY wallet ORDER BY block_time) AS burst FROM starts
)
SELECT wallet, CAST(min(block_time) AS TIMESTAMP) AS burst_start, CAST(max(block_time) AS TIMESTAMP) AS burst_end, count(*) AS transfers,
  count(DISTINCT token) AS tokens, sum(amount_usd) AS total_usd, max(amount_usd) AS largest_usd
FROM bursts GROUP BY wallet, burst HAVING sum(amount_usd) > 1000000
