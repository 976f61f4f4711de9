WITH cells AS (
    SELECT column_name, text, TRUE AS is_cell FROM transactions_raw
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        transaction_id, user_id, user_name, account_number, bank, type, currency, event_timestamp,
        channel, description))
)
SELECT column_name, count(is_cell) - count(text) AS null_count, 0::BIGINT AS nan_count,
    count(*) FILTER (text = '') AS empty_count, count(*) FILTER (text != '') AS present_count,
    count(DISTINCT text) FILTER (text != '') AS distinct_count
FROM unnest(['transaction_id', 'user_id', 'user_name', 'account_number', 'bank', 'type', 'currency',
             'event_timestamp', 'channel', 'description']) t(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'amount', count(*) - count(amount), count(*) FILTER (isnan(amount)), 0,
    count(*) FILTER (NOT isnan(amount)), count(DISTINCT amount) FILTER (NOT isnan(amount))
FROM transactions_raw
