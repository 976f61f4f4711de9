WITH fields AS (
    SELECT *, unnest(['transaction_id', 'user_id', 'user_name', 'account_number', 'bank', 'type',
                      'amount', 'currency', 'timestamp', 'channel', 'description']) AS field_name
    FROM messages WHERE body IS NOT NULL
),
judged AS (
    SELECT shard_id, shard_offset, field_name,
        CASE WHEN coalesce(json_type(body, '$.' || field_name), 'NULL') = 'NULL' THEN 'missing'
             WHEN IF(field_name = 'amount', amount IS NULL,
                     json_type(body, '$.' || field_name) != 'VARCHAR') THEN 'wrong_type'
             WHEN CASE field_name
                 WHEN 'transaction_id' THEN transaction_id = ''
                 WHEN 'user_id' THEN user_id = ''
                 WHEN 'amount' THEN isnan(amount) OR amount <= 0
                 WHEN 'type' THEN type NOT IN ('deposit', 'withdrawal', 'transfer')
                 WHEN 'currency' THEN currency != 'NGN'
                 WHEN 'channel' THEN channel NOT IN ('mobile_app', 'ussd', 'web', 'pos', 'transfer')
                 WHEN 'timestamp' THEN event_time IS NULL OR NOT contains(event_timestamp, ':')
             END THEN 'bad_value'
        END AS violation
    FROM fields
)
SELECT * FROM judged WHERE violation IS NOT NULL
UNION ALL
SELECT shard_id, shard_offset, 'payload', 'malformed_json' FROM bodies WHERE body IS NULL
