WITH outcomes AS (
    SELECT arrival_seq, correction_id,
        CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
             WHEN user_id IS NULL THEN 'missing_user_id'
             WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount'
             WHEN amount <= 0 THEN 'invalid_amount'
             WHEN coalesce(type, '') NOT IN ('deposit', 'withdrawal', 'transfer') THEN 'invalid_type'
        END AS remaining_reason
    FROM corrected
)
SELECT arrival_seq, transaction_id, user_id, error_reason, correction_id,
    CASE WHEN correction_id IS NULL THEN 'uncorrected'
         WHEN remaining_reason IS NULL THEN 'id_taken'
         ELSE 'still_invalid'
    END AS status,
    remaining_reason
FROM quarantined LEFT JOIN outcomes USING (arrival_seq)
WHERE arrival_seq NOT IN (SELECT arrival_seq FROM replayed)
