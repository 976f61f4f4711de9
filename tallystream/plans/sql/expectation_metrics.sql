WITH outcomes AS (
    SELECT 'valid_transaction_id' AS rule_name, transaction_id IS NOT NULL AS ok, is_first FROM landed
    UNION ALL SELECT 'valid_user_id', user_id IS NOT NULL, is_first FROM landed
    UNION ALL SELECT 'valid_amount', (amount > 0 AND NOT isnan(amount)) IS TRUE, is_first FROM landed
    UNION ALL SELECT 'valid_type', (type IN ('deposit', 'withdrawal', 'transfer')) IS TRUE, is_first
    FROM landed
)
SELECT rule_name, count(*) FILTER (ok) AS raw_passed, count(*) FILTER (NOT ok) AS raw_failed,
    count(*) FILTER (ok AND is_first) AS passed, count(*) FILTER (NOT ok AND is_first) AS failed
FROM (VALUES ('valid_transaction_id'), ('valid_user_id'), ('valid_amount'), ('valid_type'))
    t(rule_name)
LEFT JOIN outcomes USING (rule_name)
GROUP BY rule_name
