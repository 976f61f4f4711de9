WITH moves AS (
    SELECT *, IF(type = 'deposit', 1, -1) * TRY_CAST(amount AS DECIMAL(16, 2)) AS signed
    FROM clean_messages
)
SELECT user_id, user_name, bank, account_number, sum(signed)::DOUBLE AS balance,
    sum(greatest(signed, 0))::DOUBLE AS total_deposits,
    sum(greatest(-signed, 0))::DOUBLE AS total_withdrawals,
    count(*) AS transaction_count, max(event_time) AS last_updated
FROM moves GROUP BY ALL
