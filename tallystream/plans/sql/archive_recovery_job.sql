WITH unwrapped AS (
    SELECT shard_id, shard_offset, taken_at, body IS NULL AS was_wrapped,
        CASE WHEN body IS NOT NULL THEN body
             WHEN json_valid(payload) THEN
                 IF(json_array_length(payload) = 1 AND json_type(payload, '$[0]') = 'OBJECT',
                    payload ->> '$[0]', NULL)
        END AS event
    FROM bodies
),
mended AS (
    SELECT *, event ->> 'transaction_id' AS transaction_id, event ->> 'user_id' AS user_id,
        lower(trim(event ->> 'type', ' ')) AS type,
        json_type(event, '$.amount') = 'VARCHAR'
            AND regexp_full_match(event ->> 'amount', '[0-9]+(\.[0-9]{1,2})?') AS was_quoted,
        IF(was_quoted OR json_type(event, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
           TRY_CAST(event ->> 'amount' AS DOUBLE), NULL) AS amount,
        event ->> 'timestamp' AS sent_time
    FROM unwrapped
)
SELECT transaction_id, shard_id, shard_offset, user_id, type, amount,
    CASE WHEN regexp_matches(sent_time, ':\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\s*$')
         THEN make_timestamp(epoch_us(TRY_CAST(sent_time AS TIMESTAMPTZ)))
         WHEN regexp_matches(sent_time, '^\s*\d{4}-\d\d-\d\d') THEN TRY_CAST(sent_time AS TIMESTAMP)
    END AS event_time
FROM mended ANTI JOIN clean USING (transaction_id)
WHERE (was_wrapped OR was_quoted OR type != (event ->> 'type'))
    AND json_type(event, '$.transaction_id') = 'VARCHAR' AND transaction_id != ''
    AND json_type(event, '$.user_id') = 'VARCHAR' AND user_id != ''
    AND amount > 0 AND NOT isnan(amount) AND type IN ('deposit', 'withdrawal', 'transfer')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY taken_at, shard_id, shard_offset) = 1
