SELECT user_id, balance_date,
    coalesce(sum(money) FILTER (event_time::DATE = balance_date AND signed > 0), 0)::DOUBLE AS inflow,
    coalesce(sum(money) FILTER (event_time::DATE = balance_date AND signed < 0), 0)::DOUBLE AS outflow,
    (coalesce(max(start), 0) + sum(signed))::DOUBLE AS closing_balance
FROM dated
JOIN (SELECT DISTINCT event_time::DATE AS balance_date FROM dated) ON event_time::DATE <= balance_date
LEFT JOIN starts USING (user_id)
GROUP BY ALL
