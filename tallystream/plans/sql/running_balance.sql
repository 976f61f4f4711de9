SELECT transaction_id, user_id, row_number() OVER statement AS line_no, event_time,
    signed::DOUBLE AS signed_amount,
    (coalesce(start, 0) + sum(signed) OVER statement)::DOUBLE AS balance_after
FROM clean LEFT JOIN starts USING (user_id)
WINDOW statement AS (PARTITION BY user_id ORDER BY event_time NULLS LAST, arrival_seq)
