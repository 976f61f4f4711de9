WITH steps AS (
    SELECT shard_id, shard_offset,
        shard_offset - lag(shard_offset) OVER (PARTITION BY shard_id ORDER BY shard_offset) AS step
    FROM transaction_events
)
SELECT shard_id, min(shard_offset) AS first_offset, max(shard_offset) AS last_offset,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, count(*) AS messages,
    count(*) / (SELECT count(*) FROM transaction_events) AS share
FROM steps GROUP BY shard_id
