SELECT transaction_id, user_id, user_name, account_number, bank, type, amount, currency,
    event_time AS event_timestamp, channel, description
FROM clean_messages ANTI JOIN transactions_raw USING (transaction_id)
