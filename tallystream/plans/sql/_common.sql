-- Relations that the statements share.
WITH landed AS (
    SELECT *,
        make_timestamp(epoch_us(CAST(ingested_at AS TIMESTAMPTZ))) AS landed_at,
        CASE WHEN regexp_matches(event_timestamp, ':\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\s*$')
             THEN make_timestamp(epoch_us(TRY_CAST(event_timestamp AS TIMESTAMPTZ)))
             WHEN regexp_matches(event_timestamp, '^\s*\d{4}-\d\d-\d\d')
             THEN TRY_CAST(event_timestamp AS TIMESTAMP)
        END AS event_time,
        TRY_CAST(amount AS DECIMAL(18, 2)) AS money,
        IF(type = 'deposit', money, -money) AS signed,
        CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
             WHEN user_id IS NULL THEN 'missing_user_id'
             WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount'
             WHEN amount <= 0 THEN 'invalid_amount'
             WHEN type NOT IN ('deposit', 'withdrawal', 'transfer') THEN 'invalid_type'
        END AS error_reason,
        error_reason IS NULL AND type IS NOT NULL AS is_valid,
        row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) = 1 AS is_first
    FROM transactions_raw
),
clean AS (SELECT * FROM landed WHERE is_first AND is_valid),
dated AS (SELECT * FROM clean WHERE event_time IS NOT NULL),
quarantined AS (SELECT * FROM landed WHERE error_reason IS NOT NULL),
alerted AS (
    SELECT *, IF(amount > 100000, 'large_withdrawal', 'high_value_transaction') AS fraud_reason
    FROM clean WHERE amount > 100000 OR type = 'withdrawal'
),
accounts AS (
    SELECT user_id, user_name, bank, account_number,
        sum(signed) AS balance,
        sum(greatest(signed, 0)) AS total_deposits,
        sum(greatest(-signed, 0)) AS total_withdrawals,
        count(*) AS transaction_count,
        max(event_time) AS last_updated
    FROM clean GROUP BY ALL
),
burst_sizes AS (
    SELECT *,
        count(*) OVER (PARTITION BY user_id ORDER BY event_time
                       RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW) AS nearby,
        count(*) OVER (PARTITION BY user_id, amount ORDER BY event_time
                       RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW) AS repeats
    FROM dated
),
starts AS (
    SELECT user_id, sum(CAST(balance AS DECIMAL(18, 2))) AS start FROM opening_balances GROUP BY ALL
),
verdicts AS (
    SELECT transaction_id, is_fraud, review_id FROM fraud_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
corrected AS (
    SELECT arrival_seq, correction_id, user_name, bank, account_number, event_time,
        coalesce(c.transaction_id, q.transaction_id) AS transaction_id,
        coalesce(c.user_id, q.user_id) AS user_id,
        coalesce(c.type, q.type) AS type,
        coalesce(c.amount, q.amount) AS amount
    FROM quarantined q JOIN dlq_corrections c USING (arrival_seq)
    QUALIFY row_number() OVER (
        PARTITION BY arrival_seq ORDER BY submitted_at DESC, correction_id DESC) = 1
),
replayed AS (
    SELECT * FROM corrected ANTI JOIN clean USING (transaction_id)
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount > 0 AND NOT isnan(amount)
        AND type IN ('deposit', 'withdrawal', 'transfer')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) = 1
),
bodies AS (
    SELECT shard_id, shard_offset, make_timestamp(epoch_us(broker_time)) AS taken_at, payload,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM transaction_events
),
decoded AS (
    SELECT *,
        body ->> 'transaction_id' AS transaction_id,
        body ->> 'user_id' AS user_id,
        body ->> 'user_name' AS user_name,
        body ->> 'account_number' AS account_number,
        body ->> 'bank' AS bank,
        body ->> 'type' AS type,
        CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN TRY_CAST(body ->> 'amount' AS DOUBLE)
        END AS amount,
        body ->> 'currency' AS currency,
        body ->> 'timestamp' AS event_timestamp,
        body ->> 'channel' AS channel,
        body ->> 'description' AS description
    FROM bodies
),
messages AS (
    SELECT *,
        CASE WHEN regexp_matches(event_timestamp, ':\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\s*$')
             THEN make_timestamp(epoch_us(TRY_CAST(event_timestamp AS TIMESTAMPTZ)))
             WHEN regexp_matches(event_timestamp, '^\s*\d{4}-\d\d-\d\d')
             THEN TRY_CAST(event_timestamp AS TIMESTAMP)
        END AS event_time,
        CASE WHEN body IS NULL THEN 'malformed_json'
             WHEN coalesce(transaction_id, '') = '' THEN 'missing_transaction_id'
             WHEN coalesce(user_id, '') = '' THEN 'missing_user_id'
             WHEN coalesce(amount, 0) = 0 THEN 'missing_amount'
             WHEN amount < 0 THEN 'invalid_amount'
             WHEN coalesce(type, '') NOT IN ('deposit', 'withdrawal', 'transfer') THEN 'invalid_type'
        END AS error_reason,
        row_number() OVER (
            PARTITION BY transaction_id ORDER BY taken_at, shard_id, shard_offset) = 1 AS is_first
    FROM decoded
),
clean_messages AS (
    SELECT * FROM messages
    WHERE is_first AND transaction_id IS NOT NULL AND user_id IS NOT NULL
        AND amount > 0 AND NOT isnan(amount) AND type IN ('deposit', 'withdrawal', 'transfer')
)
