SELECT arrival_seq, transaction_id, user_id, user_name, account_number, bank, type, amount,
    currency, event_time AS event_timestamp, channel, description, landed_at AS ingested_at
FROM landed
