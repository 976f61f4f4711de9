SELECT d.transaction_id AS deposit_id, o.transaction_id AS outflow_id, user_id,
    d.amount AS deposit_amount, o.amount AS outflow_amount
FROM dated d JOIN dated o USING (user_id)
WHERE d.type = 'deposit' AND d.amount >= 50000 AND o.type != 'deposit'
    AND o.event_time BETWEEN d.event_time AND d.event_time + INTERVAL 600 SECONDS
    AND o.money BETWEEN 0.9 * d.money AND d.money
