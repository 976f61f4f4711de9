SELECT lag(landed_at) OVER (ORDER BY landed_at) AS silent_from, landed_at AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM landed QUALIFY silent_until > silent_from + INTERVAL 1 HOUR
