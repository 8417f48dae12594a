-- Per deployer of tokens created on base in the last 30 days with a latest
-- price: tokens, mean market cap, success rate and diagnostic means, with the
-- legacy multiplicities of repeated creations and prices.
WITH cc AS (SELECT DISTINCT * FROM contract_creations WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'),
recent AS (
  SELECT lower("from") AS creator, lower(address) AS token, block_time, tx_hash FROM cc
  WHERE blockchain = 'base' AND block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 30 DAY
),
same AS (SELECT lower(address) AS token FROM cc WHERE blockchain = 'base'),
lp AS (SELECT lower(contract_address) AS token, price, minute FROM (SELECT DISTINCT * FROM latest_prices WHERE minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00')),
md AS (SELECT lower(contract_address) AS token, decimals FROM (SELECT DISTINCT * FROM token_metadata) WHERE blockchain = 'base'),
pk AS (SELECT lower(contract_address) AS token, max(price) AS peak FROM minute_prices
  WHERE minute >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 30 DAY AND minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY 1),
sup AS (
  SELECT contract_address, coalesce(sum(delta), 1e18) AS total_supply FROM (
    SELECT lower(contract_address) AS contract_address, CAST(value AS DOUBLE) AS delta
    FROM erc20_transfers WHERE lower("from") = '0x0000000000000000000000000000000000000000' AND evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
    UNION ALL
    SELECT lower(contract_address), -CAST(value AS DOUBLE)
    FROM erc20_transfers WHERE lower("to") = '0x0000000000000000000000000000000000000000' AND evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
  ) GROUP BY 1
),
rows_ AS (
  SELECT r.creator, r.token, r.block_time, lp.price, pk.peak, s.total_supply AS total_supply, md.decimals
  FROM recent r JOIN same ON same.token = r.token
  JOIN lp ON lp.token = r.token LEFT JOIN pk ON pk.token = r.token
  LEFT JOIN md ON md.token = r.token
  LEFT JOIN sup s ON s.contract_address = r.token
),
scored AS (
  SELECT *, coalesce(price * abs(total_supply) / pow(10, coalesce(decimals, 18)), 0) AS cap,
         CASE WHEN coalesce(peak * abs(total_supply) / pow(10, coalesce(decimals, 18)), 0) >= 1000 THEN 1 ELSE 0 END AS ok
  FROM rows_
)
SELECT creator AS deployer, CAST(count(DISTINCT token) AS BIGINT) AS tokens_created, avg(cap) AS average_market_cap,
  CAST(sum(ok) AS DOUBLE) / count(*) * 100 AS success_rate, CAST(max(block_time) AS TIMESTAMP) AS last_token_date,
  avg(price) AS avg_current_price_usd, avg(total_supply) AS avg_total_supply, avg(decimals) AS avg_decimals
FROM scored GROUP BY 1 ORDER BY tokens_created DESC, deployer
