SELECT r.user_id, r.user_name, r.bank, r.account_number, count(*) AS replayed,
    coalesce(max(a.balance), 0)::DOUBLE AS balance_before,
    (coalesce(max(a.balance), 0)
        + sum(IF(type = 'deposit', 1, -1) * TRY_CAST(amount AS DECIMAL(16, 2))))::DOUBLE
        AS balance_after
FROM replayed r LEFT JOIN accounts a
    ON a.user_id = r.user_id AND a.user_name IS NOT DISTINCT FROM r.user_name
    AND a.bank IS NOT DISTINCT FROM r.bank AND a.account_number IS NOT DISTINCT FROM r.account_number
GROUP BY ALL
