SELECT row_number() OVER (ORDER BY balance DESC, user_id, user_name NULLS FIRST, bank NULLS FIRST,
                          account_number NULLS FIRST)::INT AS place,
    user_id, user_name, bank, account_number, balance::DOUBLE AS balance
FROM accounts QUALIFY place <= 10
