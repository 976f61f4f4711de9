SELECT table_name, expected_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows
FROM (
    SELECT 'dlq_transactions' AS table_name, count(*) AS expected_rows FROM quarantined
    UNION ALL SELECT 'transactions_clean', count(*) FROM clean
    UNION ALL SELECT 'fraud_alerts', count(*) FROM alerted
    UNION ALL SELECT 'user_balances', count(*) FROM accounts
)
