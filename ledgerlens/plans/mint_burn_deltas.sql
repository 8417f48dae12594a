-- Every mint (+value) and burn (-value) row of every token; a zero-to-zero row gives 0.
SELECT lower(contract_address) AS contract_address,
  CASE WHEN lower("from") = '0x0000000000000000000000000000000000000000' THEN CAST(value AS DOUBLE) ELSE 0 END
  - CASE WHEN lower("to") = '0x0000000000000000000000000000000000000000' THEN CAST(value AS DOUBLE) ELSE 0 END AS delta
FROM erc20_transfers WHERE lower("from") = '0x0000000000000000000000000000000000000000' OR lower("to") = '0x0000000000000000000000000000000000000000'
