SELECT CASE WHEN coalesce(transaction_id, '') = '' THEN 'missing_transaction_id'
            WHEN coalesce(user_id, '') = '' THEN 'missing_user_id'
            WHEN coalesce(amount, 0) = 0 THEN 'missing_amount'
            WHEN amount < 0 THEN 'invalid_amount'
            WHEN coalesce(type, '') NOT IN ('deposit', 'withdrawal', 'transfer') THEN 'invalid_type'
            ELSE 'ok'
       END AS front_verdict,
    coalesce(error_reason, IF(type IS NULL, 'unrouted', 'ok')) AS quarantine_verdict,
    count(*) AS row_count
FROM landed GROUP BY ALL
