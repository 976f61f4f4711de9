SELECT shard_id, shard_offset, body IS NOT NULL AS is_object, transaction_id, user_id, user_name,
    account_number, bank, type, amount, currency, event_timestamp, channel, description
FROM decoded
