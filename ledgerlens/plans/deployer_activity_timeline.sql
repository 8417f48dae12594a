-- Contracts per deployer, chain and month, and how many are listed tokens.
WITH cc AS (SELECT DISTINCT * FROM contract_creations WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'),
md AS (SELECT DISTINCT blockchain, lower(contract_address) AS a FROM token_metadata)
SELECT lower(cc."from") AS deployer, cc.blockchain, CAST(date_trunc('month', cc.block_time) AS TIMESTAMP) AS month,
  CAST(count(DISTINCT lower(cc.address)) AS BIGINT) AS contracts,
  CAST(count(DISTINCT CASE WHEN md.a IS NOT NULL THEN lower(cc.address) END) AS BIGINT) AS tokens,
  CAST(min(cc.block_time) AS TIMESTAMP) AS first_time, CAST(max(cc.block_time) AS TIMESTAMP) AS last_time
FROM cc LEFT JOIN md ON md.blockchain = cc.blockchain AND md.a = lower(cc.address)
GROUP BY 1, 2, 3
