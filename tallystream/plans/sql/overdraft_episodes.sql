WITH lines AS (
    SELECT transaction_id, user_id, event_time, row_number() OVER statement AS line_no,
        lead(event_time) OVER statement AS next_time,
        coalesce(start, 0) + sum(signed) OVER statement AS balance
    FROM dated LEFT JOIN starts USING (user_id)
    WINDOW statement AS (PARTITION BY user_id ORDER BY event_time, arrival_seq)
),
runs AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS run
    FROM lines WHERE balance < 0
)
SELECT first(transaction_id ORDER BY line_no) AS first_transaction_id, user_id,
    min(event_time) AS started_at, last(next_time ORDER BY line_no) AS ended_at,
    count(*) AS transaction_count, min(balance)::DOUBLE AS lowest_balance
FROM runs GROUP BY user_id, run
