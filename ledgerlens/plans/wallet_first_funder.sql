-- Each recipient's first positive native transfer: funder, time and value.
SELECT address, funder, CAST(t AS TIMESTAMP) AS first_funded_at, first_value FROM (
  SELECT lower("to") AS address, lower("from") AS funder, tx_block_time AS t,
         CASE WHEN ltrim(value, '0') = '' THEN '0' ELSE ltrim(value, '0') END AS first_value,
         row_number() OVER (PARTITION BY lower("to") ORDER BY tx_block_time, tx_hash, trace_index) AS rn
  FROM native_transfers
  WHERE tx_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "to" IS NOT NULL AND TRY_CAST(value AS HUGEINT) > 0
) WHERE rn = 1
