SELECT event_time::DATE AS event_date, bank,
    coalesce(sum(signed) FILTER (NOT is_late), 0)::DOUBLE AS net_at_close,
    sum(signed)::DOUBLE AS net_final, count(*) FILTER (is_late) AS late_rows,
    count(DISTINCT user_id) FILTER (is_late) AS late_users
FROM (SELECT *, landed_at::DATE > event_time::DATE AS is_late FROM dated)
GROUP BY ALL HAVING late_rows > 0
