WITH ids AS (
    SELECT 'transactions_raw' AS table_name, count(*) AS copies
    FROM transactions_raw WHERE transaction_id IS NOT NULL GROUP BY transaction_id
    UNION ALL
    SELECT 'transactions_clean', count(*) FROM clean GROUP BY transaction_id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_ids,
    count(*) FILTER (copies > 1) AS repeated_ids, coalesce(max(copies), 0) AS max_copies
FROM (VALUES ('transactions_raw'), ('transactions_clean')) t(table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
