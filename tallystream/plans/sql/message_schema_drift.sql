WITH fields AS (
    SELECT taken_at, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
             WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
             ELSE lower(field.type)
        END AS json_type
    FROM bodies, json_each(body) field
)
SELECT field_name, json_type, count(*) AS messages, min(taken_at) AS first_seen,
    max(taken_at) AS last_seen,
    (field_name = 'amount' AND json_type = 'number') OR (json_type = 'string' AND field_name IN (
        'transaction_id', 'user_id', 'user_name', 'account_number', 'bank', 'type', 'currency',
        'timestamp', 'channel', 'description')) AS expected
FROM fields GROUP BY field_name, json_type
