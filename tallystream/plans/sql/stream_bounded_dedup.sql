SELECT arrival_seq, transaction_id, user_id, type, amount, event_time,
    IF(event_time + INTERVAL 4 HOURS >= landed_at, 'accepted', 'late') AS route
FROM landed WHERE is_valid
QUALIFY route = 'late'
    OR row_number() OVER (PARTITION BY route, transaction_id, event_time ORDER BY arrival_seq) = 1
