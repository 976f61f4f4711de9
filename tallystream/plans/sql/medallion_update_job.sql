WITH stored AS (
    SELECT 'transactions_stream' AS table_name, user_id, money FROM landed
    UNION ALL SELECT 'dlq_transactions', user_id, money FROM quarantined
    UNION ALL SELECT 'transactions_clean', user_id, money FROM clean
    UNION ALL SELECT 'fraud_alerts', user_id, money FROM alerted
    UNION ALL SELECT 'user_balances', user_id, balance FROM accounts
)
SELECT t.table_name, quality, count(stored.table_name) AS row_count,
    count(DISTINCT user_id) AS user_count, coalesce(sum(money), 0)::DOUBLE AS amount_total
FROM (VALUES ('transactions_stream', 'bronze'), ('dlq_transactions', 'silver'),
             ('transactions_clean', 'silver'), ('fraud_alerts', 'silver'),
             ('user_balances', 'gold')) t(table_name, quality)
LEFT JOIN stored ON stored.table_name = t.table_name
GROUP BY ALL
