SELECT shard_id, shard_offset, transaction_id, coalesce(error_reason, 'ok') AS verdict
FROM messages
