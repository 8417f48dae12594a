-- Weekly cohort retention on base split by the senders' label category
-- (several categories count in each; no label counts as 'unlabelled').
WITH w AS (
  SELECT DISTINCT lower("from") AS address, CAST(date_trunc('week', block_time) AS DATE) AS week
  FROM evm_transactions
  WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL
), c AS (
  SELECT address, week, min(week) OVER (PARTITION BY address) AS cohort_week FROM w
), lab AS (
  SELECT DISTINCT lower(address) AS address, lower(trim(category)) AS category
  FROM address_labels WHERE blockchain = 'base' AND category IS NOT NULL
), cw AS (
  SELECT coalesce(l.category, 'unlabelled') AS category, c.cohort_week,
         CAST((c.week - c.cohort_week) // 7 AS INTEGER) AS week_offset
  FROM c LEFT JOIN lab l ON l.address = c.address
), a AS (
  SELECT category, cohort_week, week_offset, count(*) AS active_senders FROM cw GROUP BY 1, 2, 3
)
SELECT a.category, a.cohort_week, a.week_offset, CAST(s.active_senders AS BIGINT) AS cohort_size,
  CAST(a.active_senders AS BIGINT) AS active_senders, a.active_senders * 100.0 / s.active_senders AS retention_pct
FROM a JOIN a s ON s.category = a.category AND s.cohort_week = a.cohort_week AND s.week_offset = 0
