SELECT IF(amount IS NULL, 'null', 'nan') AS landed_as,
    CASE WHEN NOT (json_valid(raw_payload) AND regexp_matches(raw_payload, '^\s*\{'))
         THEN 'malformed_json'
         WHEN json_type(raw_payload, '$.amount') IS NULL THEN 'absent'
         WHEN json_type(raw_payload, '$.amount') = 'VARCHAR' THEN 'string'
         WHEN json_type(raw_payload, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN IF(isnan(CAST(raw_payload ->> 'amount' AS DOUBLE)), 'nan', 'number')
         ELSE lower(json_type(raw_payload, '$.amount'))
    END AS sent_as,
    count(*) AS row_count
FROM transactions_raw WHERE amount IS NULL OR isnan(amount) GROUP BY ALL
