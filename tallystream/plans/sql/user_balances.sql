SELECT user_id, user_name, bank, account_number, balance::DOUBLE AS balance,
    total_deposits::DOUBLE AS total_deposits, total_withdrawals::DOUBLE AS total_withdrawals,
    transaction_count, last_updated
FROM accounts
