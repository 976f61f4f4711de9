SELECT transaction_id, count(*) AS copies,
    count(DISTINCT (user_id, type, amount, event_timestamp)) AS versions,
    min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq
FROM transactions_raw WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING copies > 1
