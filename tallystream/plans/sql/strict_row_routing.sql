SELECT arrival_seq, transaction_id,
    CASE WHEN NOT is_valid THEN 'quarantine' WHEN arrival_seq = clean_seq THEN 'clean'
         ELSE 'duplicate'
    END AS route,
    IF(is_valid, NULL, coalesce(error_reason, 'invalid_type')) AS error_reason,
    IF(route = 'duplicate', clean_seq, NULL) AS duplicate_of
FROM (
    SELECT *, min(arrival_seq) FILTER (is_valid) OVER (PARTITION BY transaction_id) AS clean_seq
    FROM landed
)
