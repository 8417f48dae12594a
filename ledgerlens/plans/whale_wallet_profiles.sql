-- Profile of every wallet that sent a transfer above one million USD.
WITH tt AS (
  SELECT DISTINCT ON (blockchain, tx_hash, evt_index) * FROM evm_token_transfers
  WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' ORDER BY blockchain, tx_hash, evt_index, ingested_at
), per AS (
  SELECT lower(tx_from) AS address, count(*) FILTER (WHERE amount_usd > 1000000) AS large_transfers,
    sum(amount_usd) FILTER (WHERE amount_usd > 1000000) AS large_volume_usd, sum(amount_usd) AS total_volume_usd,
    count(DISTINCT lower("to")) FILTER (WHERE amount_usd > 1000000) AS distinct_destinations
  FROM tt WHERE tx_from IS NOT NULL GROUP BY 1
), fs AS (
  SELECT lower("from") AS address, min(block_time) AS first_seen FROM evm_transactions
  WHERE block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL GROUP BY 1
), lb AS (
  SELECT CASE WHEN blockchain = 'solana' THEN address ELSE lower(address) END AS address,
         list_sort(list_distinct(list(trim(category)))) AS labels
  FROM address_labels GROUP BY 1
)
SELECT per.address, CAST(large_transfers AS BIGINT) AS large_transfers, large_volume_usd, total_volume_usd,
  CAST(distinct_destinations AS BIGINT) AS distinct_destinations, CAST(fs.first_seen AS TIMESTAMP) AS first_seen,
  coalesce(lb.labels, CAST([] AS VARCHAR[])) AS labels
FROM per LEFT JOIN fs USING (address) LEFT JOIN lb USING (address)
WHERE large_transfers > 0
