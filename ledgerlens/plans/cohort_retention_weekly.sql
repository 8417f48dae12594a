-- Weekly cohorts of base senders by first week, and the share active in each later week.
WITH sw AS (
  SELECT DISTINCT lower("from") AS address, CAST(date_trunc('week', block_time) AS DATE) AS week
  FROM evm_transactions WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL
), c AS (SELECT address, min(week) AS cohort_week FROM sw GROUP BY 1),
a AS (
  SELECT c.cohort_week, CAST((sw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_senders
  FROM sw JOIN c USING (address) GROUP BY 1, 2
), s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT a.cohort_week, a.week_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(a.active_senders AS BIGINT) AS active_senders,
  a.active_senders * 100.0 / s.cohort_size AS retention_pct
FROM a JOIN s USING (cohort_week)
