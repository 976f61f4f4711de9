WITH waits AS (
    SELECT epoch_us(landed_at)
        - epoch_us(first(landed_at) OVER (PARTITION BY transaction_id ORDER BY arrival_seq)) AS delay
    FROM landed WHERE transaction_id IS NOT NULL QUALIFY NOT is_first
),
lags AS (SELECT epoch_us(landed_at) - epoch_us(event_time) AS delay, money FROM dated),
horizons AS (SELECT hours, hours * 3600000000 AS micros FROM unnest([1, 3, 4, 24, 168]) t(hours))
SELECT hours AS horizon_hours,
    (SELECT count(*) FROM waits) AS copies,
    (SELECT count(*) FROM waits WHERE delay > micros) AS escaping_copies,
    (SELECT count(*) FROM lags WHERE delay > micros) AS late_rows,
    (SELECT coalesce(sum(money), 0)::DOUBLE FROM lags WHERE delay > micros) AS late_amount
FROM horizons
