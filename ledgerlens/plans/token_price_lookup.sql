-- Each base token creation with its latest prices and its 30-day peak price.
WITH cc AS (SELECT DISTINCT * FROM contract_creations WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND blockchain = 'base'),
lp AS (SELECT lower(contract_address) AS token, price FROM latest_prices WHERE minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00'),
pk AS (SELECT lower(contract_address) AS token, max(price) AS peak FROM minute_prices
       WHERE minute >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 30 DAY AND minute <= TIMESTAMPTZ '2024-01-30 18:00:00+00' GROUP BY 1)
SELECT lower(cc.address) AS token_address, lp.price AS current_price_usd, pk.peak AS peak_price
FROM cc LEFT JOIN lp ON lp.token = lower(cc.address) LEFT JOIN pk ON pk.token = lower(cc.address)
