WITH judged AS (
    SELECT rule_name, threshold, is_fraud,
        IF(rule_name = 'amount_or_withdrawal', amount > threshold OR type = 'withdrawal',
           amount > threshold AND type = 'withdrawal') AS is_alerted
    FROM unnest(['amount_or_withdrawal', 'amount_and_withdrawal']) r(rule_name)
    JOIN unnest([50000, 100000, 150000, 250000, 500000]::BIGINT[]) t(threshold) ON TRUE
    LEFT JOIN (SELECT * FROM clean LEFT JOIN verdicts USING (transaction_id)) ON TRUE
)
SELECT rule_name, threshold, count(*) FILTER (is_alerted) AS alerts,
    count(*) FILTER (is_alerted AND is_fraud) AS confirmed,
    count(*) FILTER (is_alerted AND NOT is_fraud) AS cleared,
    count(*) FILTER (NOT is_alerted AND is_fraud) AS missed,
    confirmed / nullif(confirmed + cleared, 0) AS hit_rate,
    confirmed / nullif(confirmed + missed, 0) AS recall
FROM judged GROUP BY rule_name, threshold
