SELECT shard_id, shard_offset, transaction_id, user_id, user_name, account_number, bank, type,
    amount, currency, event_timestamp, channel, description, payload AS raw_payload
FROM decoded
