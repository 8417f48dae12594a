-- The 100 largest fee payers per chain over the last 30 days.
SELECT blockchain, CAST(rank AS INTEGER) AS rank, address, fee, CAST(gas_used AS BIGINT) AS gas_used, CAST(transactions AS BIGINT) AS transactions
FROM (
  SELECT *, row_number() OVER (PARTITION BY blockchain ORDER BY fee DESC, address) AS rank FROM (
    SELECT blockchain, lower(tx_from) AS address, sum(tx_fee) AS fee, sum(gas_used) AS gas_used, count(*) AS transactions
    FROM (SELECT DISTINCT * FROM gas_fees WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 30 DAY AND tx_from IS NOT NULL)
    GROUP BY 1, 2
  )
) WHERE rank <= 100
