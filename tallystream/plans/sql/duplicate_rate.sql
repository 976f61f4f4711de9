SELECT count(*) AS valid_rows, count(DISTINCT transaction_id) AS distinct_ids,
    valid_rows - distinct_ids AS duplicates, duplicates / nullif(valid_rows, 0) AS duplicate_rate
FROM landed WHERE is_valid
