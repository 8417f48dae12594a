-- One row per token transfer from its earliest delivery, with the delivery count.
SELECT blockchain, tx_hash, evt_index, CAST(block_time AS TIMESTAMP) AS block_time, lower(tx_from) AS tx_from, lower(tx_to) AS tx_to,
  lower("from") AS "from", lower("to") AS "to", lower(contract_address) AS contract_address, symbol, amount, amount_usd,
  CAST(ingested_at AS TIMESTAMP) AS ingested_at, CAST(deliveries AS BIGINT) AS deliveries
FROM (
  SELECT *, row_number() OVER (PARTITION BY blockchain, tx_hash, evt_index ORDER BY ingested_at) AS rn,
         count(*) OVER (PARTITION BY blockchain, tx_hash, evt_index) AS deliveries
  FROM evm_token_transfers
) WHERE rn = 1
