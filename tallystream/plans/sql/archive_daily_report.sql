SELECT taken_at::DATE AS archive_date, error_reason, channel, count(*) AS messages,
    count(DISTINCT user_id) FILTER (user_id != '') AS user_count
FROM messages WHERE error_reason IS NOT NULL GROUP BY ALL
