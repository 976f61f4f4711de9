WITH rated AS (
    SELECT error_reason, landed_at,
        CASE WHEN transaction_id IN (SELECT transaction_id FROM landed WHERE is_valid)
                 THEN 'has_valid_copy'
             WHEN arrival_seq IN (SELECT arrival_seq FROM dlq_corrections) THEN 'correction_submitted'
             ELSE 'open'
        END AS status,
        landed_at + INTERVAL 168 HOURS < (SELECT max(landed_at) FROM landed) AS is_old
    FROM quarantined
)
SELECT error_reason, status, count(*) AS row_count, count(*) FILTER (is_old) AS over_7_days,
    min(landed_at) AS oldest_ingested
FROM rated GROUP BY ALL
