-- Daily volume of each token, and the part of it that moves in circles between wallets.
WITH RECURSIVE transfers AS (
  SELECT blockchain, lower(contract_address) AS contract_address, date_trunc('day', block_time AT TIME ZONE 'UTC') AS day,
    lower("from") AS src, lower("to") AS dst, coalesce(amount_usd, 0) AS usd
  FROM evm_token_transfers WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY blockchain, tx_hash, evt_index ORDER BY ingested_at) = 1
), hubs AS (
  SELECT lower(address) AS address FROM address_labels
  WHERE lower(trim(category)) IN ('cex', 'bridge', 'dex', 'mev_bot', 'token') AND address IS NOT NULL
  UNION SELECT '0x0000000000000000000000000000000000000000'
), edges AS (
  SELECT DISTINCT blockchain, contract_address, day, src, dst FROM transfers
  WHERE src NOT IN (SELECT address FROM hubs) AND dst NOT IN (SELECT address FROM hubs)
), ways AS (
  SELECT * FROM edges
  UNION
  SELECT w.blockchain, w.contract_address, w.day, w.src, e.dst FROM ways w
  JOIN edges e ON e.blockchain = w.blockchain AND e.contract_address = w.contract_address AND e.day = w.day AND e.src = w.dst
), circular AS (
  SELECT e.* FROM edges e WHERE e.src = e.dst
  UNION
  SELECT e.* FROM edges e
  JOIN ways w ON w.blockchain = e.blockchain AND w.contract_address = e.contract_address AND w.day = e.day AND w.src = e.dst AND w.dst = e.src
), members AS (
  SELECT blockchain, contract_address, day, count(*) AS circular_wallets FROM (
    SELECT blockchain, contract_address, day, src AS wallet FROM circular
    UNION SELECT blockchain, contract_address, day, dst FROM circular) GROUP BY ALL
), volumes AS (
  SELECT t.blockchain, t.contract_address, t.day, count(*) AS transfers, sum(usd) AS volume_usd,
    count(c.src) AS circular_transfers, coalesce(sum(usd) FILTER (c.src IS NOT NULL), 0) AS circular_usd
  FROM transfers t LEFT JOIN circular c USING (blockchain, contract_address, day, src, dst) GROUP BY ALL
)
SELECT blockchain, contract_address, day, transfers, volume_usd, circular_transfers, circular_usd, coalesce(circular_wallets, 0) AS circular_wallets
FROM volumes LEFT JOIN members USING (blockchain, contract_address, day)
