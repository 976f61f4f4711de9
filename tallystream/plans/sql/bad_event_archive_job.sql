SELECT shard_id, shard_offset,
    strftime(taken_at, 'dlq/%Y/%m/%d/') || coalesce(transaction_id, 'unknown')
        || strftime(taken_at, '_%H%M%S.json') AS archive_key,
    error_reason, taken_at AS failed_at, payload AS raw_event
FROM messages WHERE error_reason IS NOT NULL
