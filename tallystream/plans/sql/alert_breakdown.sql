SELECT fraud_reason, count(*) AS alert_count,
    count(*) FILTER (type = 'withdrawal') AS withdrawal_count,
    count(DISTINCT user_id) AS user_count, sum(money)::DOUBLE AS total_amount
FROM alerted GROUP BY fraud_reason
