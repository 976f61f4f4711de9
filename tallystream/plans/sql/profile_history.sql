WITH marked AS (
    SELECT *, [user_name, bank, account_number]
        IS DISTINCT FROM lag([user_name, bank, account_number]) OVER timeline AS opens
    FROM dated WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, arrival_seq)
),
versions AS (
    SELECT *, count(*) FILTER (opens) OVER timeline AS version_no
    FROM marked WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, arrival_seq)
)
SELECT user_id, version_no, user_name, bank, account_number, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to,
    count(*) AS transaction_count
FROM versions GROUP BY user_id, version_no, user_name, bank, account_number
