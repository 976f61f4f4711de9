SELECT arrival_seq, transaction_id, user_id, user_name, bank, type, amount, currency, channel,
    description, raw_payload, error_reason
FROM quarantined
