SELECT transaction_id,
    first(transaction_id) OVER (
        PARTITION BY lower(trim(transaction_id, ' ')) ORDER BY arrival_seq) AS original_id,
    user_id, type, amount
FROM clean QUALIFY transaction_id != original_id
