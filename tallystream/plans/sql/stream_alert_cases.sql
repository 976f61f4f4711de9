WITH marked AS (
    SELECT *, (event_time <= lag(event_time) OVER timeline + INTERVAL 30 MINUTES) IS NOT TRUE AS opens
    FROM alerted WHERE event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, arrival_seq)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER timeline AS case_no
    FROM marked WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, arrival_seq)
)
SELECT user_id, min(event_time) AS case_start, max(event_time) AS case_end, count(*) AS alert_count,
    sum(money)::DOUBLE AS total_amount
FROM numbered GROUP BY user_id, case_no
