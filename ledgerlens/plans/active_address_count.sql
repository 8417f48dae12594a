-- Distinct lowercase addresses on either side of native transfers worth more
-- than 1 wei in the 24 hours up to the reporting instant.
WITH kept AS (
  SELECT lower("from") AS a, lower("to") AS b
  FROM native_transfers
  WHERE tx_block_time >= TIMESTAMPTZ '2024-01-30 18:00:00+00' - INTERVAL 24 HOUR
    AND tx_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
    AND TRY_CAST(value AS HUGEINT) > 1
)
SELECT CAST(count(*) AS BIGINT) AS total_active_users
FROM (SELECT a AS address FROM kept WHERE a IS NOT NULL
      UNION SELECT b FROM kept WHERE b IS NOT NULL)
