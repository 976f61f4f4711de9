WITH counted AS (
    SELECT error_reason, time_bucket(INTERVAL 15 MINUTES, taken_at)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM messages
)
SELECT window_start, count(*) AS messages, count(error_reason) AS bad_messages,
    count(error_reason) / count(*) AS bad_share
FROM counted GROUP BY window_start
