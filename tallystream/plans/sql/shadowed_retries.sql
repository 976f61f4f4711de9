SELECT retry.transaction_id, blocker.arrival_seq AS blocking_seq, retry.arrival_seq AS retry_seq,
    retry.user_id, retry.type, retry.amount,
    count(*) OVER (PARTITION BY retry.transaction_id) AS valid_copies
FROM landed blocker JOIN landed retry ON retry.transaction_id = blocker.transaction_id
WHERE blocker.is_first AND NOT blocker.is_valid AND retry.is_valid
QUALIFY row_number() OVER (PARTITION BY retry.transaction_id ORDER BY retry.arrival_seq) = 1
