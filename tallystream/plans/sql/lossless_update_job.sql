WITH booked AS (
    SELECT * FROM landed WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) = 1
),
stored AS (
    SELECT 'transactions_stream' AS table_name, user_id, money FROM landed
    UNION ALL SELECT 'dlq_transactions', user_id, money FROM landed WHERE NOT is_valid
    UNION ALL SELECT 'transactions_clean', user_id, money FROM booked
    UNION ALL SELECT 'fraud_alerts', user_id, money FROM booked
        WHERE amount > 100000 OR type = 'withdrawal'
    UNION ALL SELECT 'user_balances', user_id, sum(signed) FROM booked
        GROUP BY user_id, user_name, bank, account_number
)
SELECT t.table_name, quality, count(stored.table_name) AS row_count,
    count(DISTINCT user_id) AS user_count, coalesce(sum(money), 0)::DOUBLE AS amount_total
FROM (VALUES ('transactions_stream', 'bronze'), ('dlq_transactions', 'silver'),
             ('transactions_clean', 'silver'), ('fraud_alerts', 'silver'),
             ('user_balances', 'gold')) t(table_name, quality)
LEFT JOIN stored ON stored.table_name = t.table_name
GROUP BY ALL
