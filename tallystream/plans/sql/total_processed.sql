SELECT (SELECT count(*) FROM transactions_raw) AS received, count(*) AS processed,
    count(DISTINCT user_id) AS user_count, coalesce(sum(money), 0)::DOUBLE AS processed_amount
FROM clean
