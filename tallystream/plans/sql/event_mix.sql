WITH kinds AS (
    SELECT CASE WHEN error_reason IS NOT NULL THEN error_reason
                WHEN type IS NULL THEN 'unrouted'
                WHEN NOT is_first THEN 'duplicate'
                WHEN event_time + INTERVAL 3600 SECONDS
                    <= max(event_time) FILTER (is_first AND is_valid) OVER earlier THEN 'late'
                WHEN amount > 100000 THEN 'large'
                ELSE 'normal'
           END AS kind
    FROM landed
    WINDOW earlier AS (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT kind, count(*) AS row_count, row_count / sum(row_count) OVER () AS share
FROM kinds GROUP BY kind
