WITH RECURSIVE holdings AS (
    SELECT DISTINCT user_id, bank, account_number FROM clean WHERE bank != '' AND account_number != ''
),
reach(user_id, other) AS (
    SELECT user_id, user_id FROM clean
    UNION
    SELECT reach.user_id, b.user_id
    FROM reach JOIN holdings a ON a.user_id = reach.other JOIN holdings b USING (bank, account_number)
),
members AS (SELECT user_id, min(other) AS ring_id FROM reach GROUP BY user_id)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size,
    (sum(coalesce(alerts, 0)) OVER ring)::BIGINT AS ring_alerts
FROM members LEFT JOIN (SELECT user_id, count(*) AS alerts FROM alerted GROUP BY ALL) USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)
