SELECT transaction_id,
    first(transaction_id) OVER (
        PARTITION BY user_id, type, amount, event_time ORDER BY arrival_seq) AS original_id,
    user_id, type, amount, event_time
FROM dated QUALIFY transaction_id != original_id
