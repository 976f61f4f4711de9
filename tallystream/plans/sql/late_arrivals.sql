SELECT *, (epoch_us(newest_seen) - epoch_us(event_time)) // 1000000 AS seconds_behind
FROM (
    SELECT transaction_id, arrival_seq, user_id, event_time,
        max(event_time) OVER (
            ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM dated
)
WHERE seconds_behind >= 3600
