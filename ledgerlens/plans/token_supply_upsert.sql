-- Per token: minted, burned, net supply (1e18 when every value is NULL), events and last event time.
SELECT lower(contract_address) AS contract_address,
  coalesce(sum(CAST(value AS DOUBLE)) FILTER (WHERE lower("from") = '0x0000000000000000000000000000000000000000'), 0) AS minted,
  coalesce(sum(CAST(value AS DOUBLE)) FILTER (WHERE lower("to") = '0x0000000000000000000000000000000000000000'), 0) AS burned,
  CASE WHEN count(value) > 0 THEN coalesce(sum(CAST(value AS DOUBLE)) FILTER (WHERE lower("from") = '0x0000000000000000000000000000000000000000'), 0)
                                - coalesce(sum(CAST(value AS DOUBLE)) FILTER (WHERE lower("to") = '0x0000000000000000000000000000000000000000'), 0) ELSE 1e18 END AS total_supply,
  CAST(count(*) FILTER (WHERE lower("from") = '0x0000000000000000000000000000000000000000') + count(*) FILTER (WHERE lower("to") = '0x0000000000000000000000000000000000000000') AS BIGINT) AS events,
  CAST(max(evt_block_time) AS TIMESTAMP) AS last_event_time
FROM erc20_transfers
WHERE evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND (lower("from") = '0x0000000000000000000000000000000000000000' OR lower("to") = '0x0000000000000000000000000000000000000000')
GROUP BY 1
