-- Gini coefficient and top-10 share per token and day with transfers, from every balance of every such day.
WITH moved AS (
  SELECT blockchain, lower(contract_address) AS token, date_trunc('day', evt_block_time) AS day, lower("from") AS s, lower("to") AS r, CAST(value AS DOUBLE) AS v
  FROM erc20_transfers WHERE value IS NOT NULL AND evt_block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00'
), legs AS (
  SELECT * FROM (SELECT blockchain, token, day, r AS holder, v AS change, v AS received FROM moved UNION ALL SELECT blockchain, token, day, s, -v, 0 FROM moved)
  WHERE holder <> '0x0000000000000000000000000000000000000000'
), days AS (SELECT DISTINCT blockchain, token, day FROM moved),
balances AS (
  SELECT d.blockchain, d.token, d.day, holder, sum(change) AS b FROM days d JOIN legs l ON l.blockchain = d.blockchain AND l.token = d.token AND l.day <= d.day
  GROUP BY 1, 2, 3, 4 HAVING sum(change) > 1e-9 * sum(received)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY blockchain, token, day ORDER BY b) AS i, count(*) OVER (PARTITION BY blockchain, token, day) AS n FROM balances
)
SELECT d.blockchain, d.token AS contract_address, CAST(d.day AS TIMESTAMP) AS day, count(b) AS holders,
  round(sum((2 * i - n - 1) * b) / (max(n) * sum(b)), 9) AS gini, 100 * sum(b) FILTER (WHERE i > n - 10) / sum(b) AS top10_share_pct
FROM days d LEFT JOIN ranked r ON r.blockchain = d.blockchain AND r.token = d.token AND r.day = d.day
GROUP BY 1, 2, 3
