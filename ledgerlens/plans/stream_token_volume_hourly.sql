-- Hourly USD volume and distinct senders per chain and token from deliveries
-- at most two hours late, each transfer once.
WITH t AS (
  SELECT DISTINCT ON (blockchain, tx_hash, evt_index) *
  FROM evm_token_transfers WHERE epoch_us(ingested_at) - epoch_us(block_time) <= 7200000000
  ORDER BY blockchain, tx_hash, evt_index, ingested_at
)
SELECT blockchain, lower(contract_address) AS contract_address, CAST(date_trunc('hour', block_time) AS TIMESTAMP) AS hour,
  CAST(count(*) AS BIGINT) AS transfers, sum(amount_usd) AS volume_usd, CAST(count(DISTINCT lower(tx_from)) AS BIGINT) AS distinct_senders
FROM t GROUP BY 1, 2, 3
