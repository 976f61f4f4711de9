WITH RECURSIVE users AS (
    SELECT user_id, coalesce(avg(is_fraud::INT), 0) AS own_risk
    FROM clean LEFT JOIN verdicts USING (transaction_id) GROUP BY user_id
),
steps(step, user_id, bank, account_number, own_risk, risk) AS (
    SELECT DISTINCT 0, user_id, bank, account_number, own_risk, own_risk
    FROM clean JOIN users USING (user_id) WHERE bank != '' AND account_number != ''
    UNION ALL
    SELECT step + 1, user_id, bank, account_number, own_risk,
        (own_risk + avg(account_risk) OVER (PARTITION BY user_id)) / 2
    FROM (
        SELECT *, avg(risk) OVER (PARTITION BY bank, account_number) AS account_risk
        FROM steps WHERE step < 10
    )
)
SELECT user_id, own_risk, coalesce(risk, own_risk) AS risk
FROM users
LEFT JOIN (SELECT user_id, max(risk) AS risk FROM steps WHERE step = 10 GROUP BY ALL) USING (user_id)
