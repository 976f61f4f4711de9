SELECT transaction_id, user_id, user_name, account_number, bank, type, amount, currency,
    event_time AS event_timestamp, channel, description, event_time::DATE AS event_date
FROM landed WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) = 1
