-- Distinct EVM token transfers above one million USD, from their first delivery.
SELECT blockchain, tx_hash, evt_index, CAST(block_time AS TIMESTAMP) AS block_time, lower(tx_from) AS wallet,
  lower("to") AS destination, symbol, amount_usd, CAST(ingested_at AS TIMESTAMP) AS ingested_at,
  CAST(floor((epoch_us(ingested_at) - epoch_us(block_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM (
  SELECT *, row_number() OVER (PARTITION BY blockchain, tx_hash, evt_index ORDER BY ingested_at) AS rn
  FROM evm_token_transfers WHERE amount_usd > 1000000
) WHERE rn = 1
