WITH latest AS (
    SELECT user_id, user_name, bank, account_number FROM clean
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, arrival_seq DESC) = 1
),
totals AS (
    SELECT user_id, sum(balance)::DOUBLE AS balance, sum(total_deposits)::DOUBLE AS total_deposits,
        sum(total_withdrawals)::DOUBLE AS total_withdrawals,
        sum(transaction_count)::BIGINT AS transaction_count, max(last_updated) AS last_updated,
        count(*) AS profile_count
    FROM accounts GROUP BY user_id
)
SELECT * FROM latest JOIN totals USING (user_id)
