-- Tokens created in the last 24 hours with their transfers, minted amount and receivers.
WITH c AS (
  SELECT blockchain, token_address, deployer, created_at FROM (
    SELECT blockchain, lower(address) AS token_address, lower("from") AS deployer, block_time AS created_at,
           row_number() OVER (PARTITION BY blockchain, lower(address) ORDER BY block_time, tx_hash) AS rn
    FROM contract_creations WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 24 HOUR
  ) WHERE rn = 1
), act AS (
  SELECT e.blockchain, lower(e.contract_address) AS token_address, count(*) AS transfers,
    sum(CAST(e.value AS DOUBLE)) FILTER (WHERE lower(e."from") = '0x0000000000000000000000000000000000000000') AS minted,
    count(DISTINCT lower(e."to")) FILTER (WHERE lower(e."to") <> '0x0000000000000000000000000000000000000000') AS receivers
  FROM erc20_transfers e WHERE e.evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY 1, 2
), sy AS (SELECT blockchain, lower(contract_address) AS token_address, min(symbol) AS symbol FROM token_metadata GROUP BY 1, 2)
SELECT c.blockchain, c.token_address, c.deployer, CAST(c.created_at AS TIMESTAMP) AS created_at, sy.symbol,
  CAST(coalesce(act.transfers, 0) AS BIGINT) AS transfers, coalesce(act.minted, 0.0) AS minted,
  CAST(coalesce(act.receivers, 0) AS BIGINT) AS distinct_receivers
FROM c LEFT JOIN act USING (blockchain, token_address) LEFT JOIN sy USING (blockchain, token_address)
