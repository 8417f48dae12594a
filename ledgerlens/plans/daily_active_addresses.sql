-- Distinct lowercase senders per UTC day on base.
SELECT CAST(date_trunc('day', block_time) AS TIMESTAMP) AS day, CAST(count(DISTINCT lower("from")) AS BIGINT) AS active_addresses
FROM evm_transactions
WHERE blockchain = 'base' AND block_time <= TIMESTAMPTZ '2024-01-30 18:00:00+00' AND "from" IS NOT NULL
GROUP BY 1
