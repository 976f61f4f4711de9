SELECT user_id, count(*) AS received, count(error_reason) AS quarantined,
    count(*) FILTER (is_clean) AS clean,
    count(*) FILTER (is_clean AND (amount > 100000 OR type = 'withdrawal')) AS alerts,
    count(DISTINCT [user_name, bank, account_number]) FILTER (is_clean) AS accounts,
    coalesce(sum(signed) FILTER (is_clean), 0)::DOUBLE AS balance
FROM (SELECT *, is_first AND is_valid AS is_clean FROM landed)
GROUP BY user_id
