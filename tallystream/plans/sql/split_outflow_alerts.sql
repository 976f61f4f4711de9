SELECT transaction_id, user_id, event_time, count(*) OVER last_day AS window_count,
    (sum(money) OVER last_day)::DOUBLE AS window_amount
FROM dated WHERE type != 'deposit' AND amount <= 100000
WINDOW last_day AS (PARTITION BY user_id ORDER BY event_time
                    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
QUALIFY window_amount > 100000
