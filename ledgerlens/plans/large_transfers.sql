-- Base token transfers above one million USD since yesterday's midnight, earliest delivery.
SELECT blockchain, tx_hash, evt_index, CAST(block_time AS TIMESTAMP) AS block_time, lower(tx_from) AS tx_from, lower(tx_to) AS tx_to,
  lower("from") AS "from", lower("to") AS "to", lower(contract_address) AS contract_address, symbol, amount, amount_usd,
  CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY blockchain, tx_hash, evt_index ORDER BY ingested_at) AS rn FROM evm_token_transfers
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND block_time >= TIMESTAMPTZ '2024-01-29 00:00:00+00' AND amount_usd > 1000000
) WHERE rn = 1
