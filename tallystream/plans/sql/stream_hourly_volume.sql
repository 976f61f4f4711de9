SELECT date_trunc('hour', event_time) AS hour_start, channel, type, count(*) AS transaction_count,
    sum(money)::DOUBLE AS total_amount, max(amount) AS max_amount
FROM clean GROUP BY ALL
