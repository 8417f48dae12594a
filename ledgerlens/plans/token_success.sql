-- Each token created on base in the last 30 days that has a latest price, with
-- its look-back peak valuation and whether that reaches 1,000 USD.
WITH cc AS (SELECT DISTINCT * FROM contract_creations WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'),
first_ AS (
  SELECT token FROM (
    SELECT lower(address) AS token,
           row_number() OVER (PARTITION BY lower(address) ORDER BY block_time, tx_hash) AS rn
    FROM cc WHERE blockchain = 'base' AND block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 30 DAY
  ) WHERE rn = 1
),
lp AS (SELECT DISTINCT lower(contract_address) AS token FROM latest_prices WHERE minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00'),
md AS (SELECT lower(contract_address) AS token, min(decimals) AS decimals FROM token_metadata WHERE blockchain = 'base' GROUP BY 1),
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
scored AS (
  SELECT f.token, pk.peak, s.total_supply, md.decimals,
         coalesce(pk.peak * abs(s.total_supply) / pow(10, coalesce(md.decimals, 18)), 0) AS peak_cap
  FROM first_ f JOIN lp ON lp.token = f.token
  LEFT JOIN md ON md.token = f.token LEFT JOIN pk ON pk.token = f.token
  LEFT JOIN sup s ON s.contract_address = f.token
)
SELECT token AS token_address, peak AS peak_price, total_supply, CAST(decimals AS INTEGER) AS decimals,
  peak_cap AS peak_market_cap_usd, CAST(CASE WHEN peak_cap >= 1000 THEN 1 ELSE 0 END AS INTEGER) AS is_successful
FROM scored
