-- Share of each deployed token held by its deployer and the wallets the deployer funded first.
WITH deployed AS (
  SELECT blockchain, lower(address) AS token, arg_min(lower("from"), (block_time, tx_hash)) AS deployer
  FROM contract_creations WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY 1, 2
), moved AS (
  SELECT blockchain, lower(contract_address) AS token, lower("from") AS s, lower("to") AS r, CAST(value AS DOUBLE) AS v
  FROM erc20_transfers WHERE value IS NOT NULL AND evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), balances AS (
  SELECT blockchain, token, holder, sum(change) AS balance FROM (
    SELECT blockchain, token, r AS holder, v AS change, v AS received FROM moved UNION ALL SELECT blockchain, token, s, -v, 0 FROM moved)
  WHERE holder <> '0x0000000000000000000000000000000000000000' GROUP BY 1, 2, 3 HAVING sum(change) > 1e-9 * sum(received)
), funded AS (
  SELECT lower("to") AS wallet, arg_min(lower("from"), (tx_block_time, tx_hash, trace_index)) AS funder FROM native_transfers
  WHERE tx_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "to" IS NOT NULL AND TRY_CAST(value AS HUGEINT) > 0 GROUP BY 1
)
SELECT d.blockchain, d.token AS token_address, d.deployer,
  count(*) FILTER (WHERE holder = deployer OR funder = deployer) AS insiders_holding,
  100 * coalesce(sum(balance) FILTER (WHERE holder = deployer), 0) / sum(balance) AS deployer_share_pct,
  100 * coalesce(sum(balance) FILTER (WHERE holder = deployer OR funder = deployer), 0) / sum(balance) AS insider_share_pct
FROM deployed d LEFT JOIN balances b ON b.blockchain = d.blockchain AND b.token = d.token LEFT JOIN funded f ON f.wallet = b.holder
WHERE (d.blockchain, d.token) IN (SELECT (blockchain, token) FROM moved)
GROUP BY 1, 2, 3
