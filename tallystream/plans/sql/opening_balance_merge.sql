WITH parts AS (
    SELECT *, FALSE AS is_opening FROM accounts
    UNION ALL
    SELECT user_id, user_name, bank, account_number, balance::DECIMAL(18, 2),
        total_deposits::DECIMAL(18, 2), total_withdrawals::DECIMAL(18, 2), transaction_count,
        make_timestamp(epoch_us(last_updated)), TRUE
    FROM opening_balances
)
SELECT user_id, user_name, bank, account_number, sum(balance)::DOUBLE AS balance,
    sum(total_deposits)::DOUBLE AS total_deposits,
    sum(total_withdrawals)::DOUBLE AS total_withdrawals,
    sum(transaction_count)::BIGINT AS transaction_count, max(last_updated) AS last_updated,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_opening) THEN 'unchanged' ELSE 'inserted'
    END AS merge_action
FROM parts GROUP BY ALL
