-- Per raw table: rows read, copies, rows after the reporting instant, invalid and kept rows.
SELECT 'evm_transactions' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("block_number" IS NULL OR "block_time" IS NULL OR "blockchain" IS NULL OR "gas_price" IS NULL OR "gas_used" IS NULL OR "hash" IS NULL OR "nonce" IS NULL OR "success" IS NULL OR "value" IS NULL) OR (coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("to" IS NOT NULL AND NOT regexp_full_match("to", '0x[0-9a-fA-F]{40}')), FALSE)) OR (("value" IS NOT NULL AND NOT regexp_full_match("value", '[0-9]+'))))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("block_number" IS NULL OR "block_time" IS NULL OR "blockchain" IS NULL OR "gas_price" IS NULL OR "gas_used" IS NULL OR "hash" IS NULL OR "nonce" IS NULL OR "success" IS NULL OR "value" IS NULL) OR (coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("to" IS NOT NULL AND NOT regexp_full_match("to", '0x[0-9a-fA-F]{40}')), FALSE)) OR (("value" IS NOT NULL AND NOT regexp_full_match("value", '[0-9]+'))))) AS BIGINT) AS rows_kept
FROM (SELECT "hash", "blockchain", "block_number", "block_time", "from", "to", "value", "gas_used", "gas_price", "nonce", "success", "method_id", count(*) AS copies FROM evm_transactions GROUP BY "hash", "blockchain", "block_number", "block_time", "from", "to", "value", "gas_used", "gas_price", "nonce", "success", "method_id")
UNION ALL
SELECT 'gas_fees' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("block_number" IS NULL OR "block_time" IS NULL OR "blockchain" IS NULL OR "gas_price" IS NULL OR "tx_fee" IS NULL OR "tx_hash" IS NULL) OR (coalesce(("tx_from" IS NOT NULL AND NOT regexp_full_match("tx_from", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("block_number" IS NULL OR "block_time" IS NULL OR "blockchain" IS NULL OR "gas_price" IS NULL OR "tx_fee" IS NULL OR "tx_hash" IS NULL) OR (coalesce(("tx_from" IS NOT NULL AND NOT regexp_full_match("tx_from", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_kept
FROM (SELECT "blockchain", "block_time", "block_number", "tx_hash", "tx_from", "gas_used", "gas_price", "tx_fee", "tx_fee_usd", count(*) AS copies FROM gas_fees GROUP BY "blockchain", "block_time", "block_number", "tx_hash", "tx_from", "gas_used", "gas_price", "tx_fee", "tx_fee_usd")
UNION ALL
SELECT 'native_transfers' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("tx_block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("tx_block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("from" IS NULL OR "trace_index" IS NULL OR "tx_block_number" IS NULL OR "tx_block_time" IS NULL OR "tx_hash" IS NULL OR "value" IS NULL) OR (coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("to" IS NOT NULL AND NOT regexp_full_match("to", '0x[0-9a-fA-F]{40}')), FALSE)) OR (("value" IS NOT NULL AND NOT regexp_full_match("value", '[0-9]+'))))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("tx_block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("from" IS NULL OR "trace_index" IS NULL OR "tx_block_number" IS NULL OR "tx_block_time" IS NULL OR "tx_hash" IS NULL OR "value" IS NULL) OR (coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("to" IS NOT NULL AND NOT regexp_full_match("to", '0x[0-9a-fA-F]{40}')), FALSE)) OR (("value" IS NOT NULL AND NOT regexp_full_match("value", '[0-9]+'))))) AS BIGINT) AS rows_kept
FROM (SELECT "tx_hash", "trace_index", "tx_block_time", "tx_block_number", "from", "to", "value", count(*) AS copies FROM native_transfers GROUP BY "tx_hash", "trace_index", "tx_block_time", "tx_block_number", "from", "to", "value")
UNION ALL
SELECT 'evm_token_transfers' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("amount" IS NULL OR "block_time" IS NULL OR "blockchain" IS NULL OR "contract_address" IS NULL OR "evt_index" IS NULL OR "from" IS NULL OR "ingested_at" IS NULL OR "to" IS NULL OR "tx_from" IS NULL OR "tx_hash" IS NULL OR "tx_to" IS NULL) OR (coalesce(("tx_from" IS NOT NULL AND NOT regexp_full_match("tx_from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("tx_to" IS NOT NULL AND NOT regexp_full_match("tx_to", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("to" IS NOT NULL AND NOT regexp_full_match("to", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE)) OR (coalesce("amount_usd" < 0, FALSE)))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("amount" IS NULL OR "block_time" IS NULL OR "blockchain" IS NULL OR "contract_address" IS NULL OR "evt_index" IS NULL OR "from" IS NULL OR "ingested_at" IS NULL OR "to" IS NULL OR "tx_from" IS NULL OR "tx_hash" IS NULL OR "tx_to" IS NULL) OR (coalesce(("tx_from" IS NOT NULL AND NOT regexp_full_match("tx_from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("tx_to" IS NOT NULL AND NOT regexp_full_match("tx_to", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("to" IS NOT NULL AND NOT regexp_full_match("to", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE)) OR (coalesce("amount_usd" < 0, FALSE)))) AS BIGINT) AS rows_kept
FROM (SELECT "blockchain", "tx_hash", "evt_index", "block_time", "tx_from", "tx_to", "from", "to", "contract_address", "symbol", "amount", "amount_usd", min("ingested_at") AS "ingested_at", count(*) AS copies FROM evm_token_transfers GROUP BY "blockchain", "tx_hash", "evt_index", "block_time", "tx_from", "tx_to", "from", "to", "contract_address", "symbol", "amount", "amount_usd")
UNION ALL
SELECT 'solana_transactions' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("block_slot" IS NULL OR "block_time" IS NULL OR "id" IS NULL OR "signer" IS NULL OR "success" IS NULL) OR (coalesce(("id" IS NOT NULL AND NOT regexp_full_match("id", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE) OR coalesce(("signer" IS NOT NULL AND NOT regexp_full_match("signer", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("block_slot" IS NULL OR "block_time" IS NULL OR "id" IS NULL OR "signer" IS NULL OR "success" IS NULL) OR (coalesce(("id" IS NOT NULL AND NOT regexp_full_match("id", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE) OR coalesce(("signer" IS NOT NULL AND NOT regexp_full_match("signer", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_kept
FROM (SELECT "id", "block_slot", "block_time", "signer", "fee", "success", count(*) AS copies FROM solana_transactions GROUP BY "id", "block_slot", "block_time", "signer", "fee", "success")
UNION ALL
SELECT 'solana_token_transfers' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("amount" IS NULL OR "block_time" IS NULL OR "from_owner" IS NULL OR "ingested_at" IS NULL OR "instruction_index" IS NULL OR "token_mint_address" IS NULL OR "tx_id" IS NULL) OR (coalesce(("tx_id" IS NOT NULL AND NOT regexp_full_match("tx_id", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE) OR coalesce(("from_owner" IS NOT NULL AND NOT regexp_full_match("from_owner", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE) OR coalesce(("to_owner" IS NOT NULL AND NOT regexp_full_match("to_owner", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE) OR coalesce(("token_mint_address" IS NOT NULL AND NOT regexp_full_match("token_mint_address", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE)) OR (coalesce("amount_usd" < 0, FALSE)))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("amount" IS NULL OR "block_time" IS NULL OR "from_owner" IS NULL OR "ingested_at" IS NULL OR "instruction_index" IS NULL OR "token_mint_address" IS NULL OR "tx_id" IS NULL) OR (coalesce(("tx_id" IS NOT NULL AND NOT regexp_full_match("tx_id", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE) OR coalesce(("from_owner" IS NOT NULL AND NOT regexp_full_match("from_owner", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE) OR coalesce(("to_owner" IS NOT NULL AND NOT regexp_full_match("to_owner", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE) OR coalesce(("token_mint_address" IS NOT NULL AND NOT regexp_full_match("token_mint_address", '[1-9A-HJ-NP-Za-km-z]{32,88}')), FALSE)) OR (coalesce("amount_usd" < 0, FALSE)))) AS BIGINT) AS rows_kept
FROM (SELECT "tx_id", "instruction_index", "block_time", "from_owner", "to_owner", "token_mint_address", "symbol", "amount", "amount_usd", min("ingested_at") AS "ingested_at", count(*) AS copies FROM solana_token_transfers GROUP BY "tx_id", "instruction_index", "block_time", "from_owner", "to_owner", "token_mint_address", "symbol", "amount", "amount_usd")
UNION ALL
SELECT 'erc20_transfers' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("evt_block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("evt_block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("blockchain" IS NULL OR "contract_address" IS NULL OR "evt_block_number" IS NULL OR "evt_block_time" IS NULL OR "evt_index" IS NULL OR "evt_tx_hash" IS NULL OR "from" IS NULL OR "to" IS NULL) OR (coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("to" IS NOT NULL AND NOT regexp_full_match("to", '0x[0-9a-fA-F]{40}')), FALSE)) OR (("value" IS NOT NULL AND NOT regexp_full_match("value", '[0-9]+'))))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("evt_block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("blockchain" IS NULL OR "contract_address" IS NULL OR "evt_block_number" IS NULL OR "evt_block_time" IS NULL OR "evt_index" IS NULL OR "evt_tx_hash" IS NULL OR "from" IS NULL OR "to" IS NULL) OR (coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("to" IS NOT NULL AND NOT regexp_full_match("to", '0x[0-9a-fA-F]{40}')), FALSE)) OR (("value" IS NOT NULL AND NOT regexp_full_match("value", '[0-9]+'))))) AS BIGINT) AS rows_kept
FROM (SELECT "blockchain", "contract_address", "evt_tx_hash", "evt_index", "evt_block_time", "evt_block_number", "from", "to", "value", count(*) AS copies FROM erc20_transfers GROUP BY "blockchain", "contract_address", "evt_tx_hash", "evt_index", "evt_block_time", "evt_block_number", "from", "to", "value")
UNION ALL
SELECT 'contract_creations' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("address" IS NULL OR "block_number" IS NULL OR "block_time" IS NULL OR "blockchain" IS NULL OR "from" IS NULL OR "tx_hash" IS NULL) OR (coalesce(("address" IS NOT NULL AND NOT regexp_full_match("address", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("block_time" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("address" IS NULL OR "block_number" IS NULL OR "block_time" IS NULL OR "blockchain" IS NULL OR "from" IS NULL OR "tx_hash" IS NULL) OR (coalesce(("address" IS NOT NULL AND NOT regexp_full_match("address", '0x[0-9a-fA-F]{40}')), FALSE) OR coalesce(("from" IS NOT NULL AND NOT regexp_full_match("from", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_kept
FROM (SELECT "blockchain", "address", "from", "block_time", "block_number", "tx_hash", count(*) AS copies FROM contract_creations GROUP BY "blockchain", "address", "from", "block_time", "block_number", "tx_hash")
UNION ALL
SELECT 'token_metadata' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT FALSE AND (("blockchain" IS NULL OR "contract_address" IS NULL) OR (coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT FALSE AND NOT (("blockchain" IS NULL OR "contract_address" IS NULL) OR (coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_kept
FROM (SELECT "contract_address", "blockchain", "symbol", "name", "decimals", count(*) AS copies FROM token_metadata GROUP BY "contract_address", "blockchain", "symbol", "name", "decimals")
UNION ALL
SELECT 'latest_prices' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("minute" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("minute" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("blockchain" IS NULL OR "contract_address" IS NULL OR "minute" IS NULL OR "price" IS NULL) OR (coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("minute" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("blockchain" IS NULL OR "contract_address" IS NULL OR "minute" IS NULL OR "price" IS NULL) OR (coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_kept
FROM (SELECT "contract_address", "blockchain", "symbol", "price", "minute", count(*) AS copies FROM latest_prices GROUP BY "contract_address", "blockchain", "symbol", "price", "minute")
UNION ALL
SELECT 'minute_prices' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("minute" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("minute" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("blockchain" IS NULL OR "contract_address" IS NULL OR "minute" IS NULL OR "price" IS NULL) OR (coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("minute" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("blockchain" IS NULL OR "contract_address" IS NULL OR "minute" IS NULL OR "price" IS NULL) OR (coalesce(("contract_address" IS NOT NULL AND NOT regexp_full_match("contract_address", '0x[0-9a-fA-F]{40}')), FALSE)) OR (FALSE))) AS BIGINT) AS rows_kept
FROM (SELECT "contract_address", "blockchain", "minute", "price", "symbol", count(*) AS copies FROM minute_prices GROUP BY "contract_address", "blockchain", "minute", "price", "symbol")
UNION ALL
SELECT 'address_labels' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS rows_duplicate,
  CAST(count(*) FILTER (WHERE coalesce("created_at" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE)) AS BIGINT) AS rows_after_as_of,
  CAST(count(*) FILTER (WHERE NOT coalesce("created_at" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND (("address" IS NULL OR "blockchain" IS NULL OR "category" IS NULL OR "created_at" IS NULL OR "name" IS NULL) OR (coalesce((CASE WHEN blockchain = 'solana' THEN ("address" IS NOT NULL AND NOT regexp_full_match("address", '[1-9A-HJ-NP-Za-km-z]{32,88}')) ELSE ("address" IS NOT NULL AND NOT regexp_full_match("address", '0x[0-9a-fA-F]{40}')) END), FALSE)) OR (FALSE))) AS BIGINT) AS rows_invalid,
  CAST(count(*) FILTER (WHERE NOT coalesce("created_at" > TIMESTAMPTZ '2024-01-30 18:00:00+00', FALSE) AND NOT (("address" IS NULL OR "blockchain" IS NULL OR "category" IS NULL OR "created_at" IS NULL OR "name" IS NULL) OR (coalesce((CASE WHEN blockchain = 'solana' THEN ("address" IS NOT NULL AND NOT regexp_full_match("address", '[1-9A-HJ-NP-Za-km-z]{32,88}')) ELSE ("address" IS NOT NULL AND NOT regexp_full_match("address", '0x[0-9a-fA-F]{40}')) END), FALSE)) OR (FALSE))) AS BIGINT) AS rows_kept
FROM (SELECT "address", "blockchain", "category", "name", "created_at", count(*) AS copies FROM address_labels GROUP BY "address", "blockchain", "category", "name", "created_at")
