SELECT transaction_id, count(*) AS messages, min(taken_at) AS first_broker_time,
    IF(min(taken_at) <= (SELECT max(landed_at) FROM landed), 'lost', 'pending') AS status
FROM decoded ANTI JOIN transactions_raw USING (transaction_id)
WHERE transaction_id IS NOT NULL GROUP BY transaction_id
