SELECT c.user_id, count(*) FILTER (nearby >= 6) AS velocity_hits,
    count(*) FILTER (repeats >= 3) AS repeat_hits,
    count(*) FILTER (c.type = 'withdrawal' AND c.amount > 100000) AS large_withdrawals,
    sum(c.money)::DOUBLE AS flagged_amount
FROM clean c LEFT JOIN burst_sizes USING (transaction_id)
WHERE nearby >= 6 OR repeats >= 3 OR (c.type = 'withdrawal' AND c.amount > 100000)
GROUP BY c.user_id
