SELECT 'total_processed' AS widget, 'all' AS label, 0 AS place, count(*)::DOUBLE AS figure FROM clean
UNION ALL
SELECT 'duplicate_rate', 'all', 0, 1 - count(DISTINCT transaction_id) / nullif(count(*), 0)
FROM landed WHERE is_valid
UNION ALL
SELECT 'quarantine', error_reason, 0, count(*) FROM quarantined GROUP BY error_reason
UNION ALL
SELECT 'alerts', fraud_reason, 0, count(*) FROM alerted GROUP BY fraud_reason
UNION ALL
SELECT 'top_balances', user_id, row_number() OVER (ORDER BY balance DESC, user_id)::INT AS place,
    balance::DOUBLE
FROM accounts QUALIFY place <= 10
