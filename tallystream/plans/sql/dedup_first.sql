SELECT arrival_seq, transaction_id, user_id, user_name, account_number, bank, type, amount,
    currency, event_timestamp, channel, description
FROM landed WHERE is_first
