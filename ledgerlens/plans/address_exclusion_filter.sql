-- Token transfers whose sender is not NULL and not labelled cex, bridge, dex or mev_bot.
SELECT blockchain, tx_hash, evt_index, CAST(block_time AS TIMESTAMP) AS block_time, lower(tx_from) AS tx_from, lower(tx_to) AS tx_to,
  lower("from") AS "from", lower("to") AS "to", lower(contract_address) AS contract_address, symbol, amount, amount_usd,
  CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM evm_token_transfers
WHERE tx_from IS NOT NULL AND lower(tx_from) NOT IN (
  SELECT CASE WHEN blockchain = 'solana' THEN address ELSE lower(address) END FROM address_labels
  WHERE lower(trim(category)) IN ('cex', 'bridge', 'dex', 'mev_bot'))
