SELECT user_id, user_name, bank, account_number,
    (sum(signed) FILTER (landed_at < TIMESTAMP '2025-01-01'))::DOUBLE AS balance_then,
    count(*) FILTER (landed_at < TIMESTAMP '2025-01-01') AS count_then,
    sum(signed)::DOUBLE AS balance_now, count(*) AS count_now
FROM clean GROUP BY ALL
