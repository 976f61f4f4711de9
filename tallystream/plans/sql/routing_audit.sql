SELECT landed_at::DATE AS ingest_date, count(*) AS raw_rows,
    count(error_reason) AS quarantined,
    count(*) FILTER (error_reason IS NULL AND type IS NULL) AS unrouted,
    count(*) FILTER (is_valid AND is_first) AS clean,
    count(*) FILTER (is_valid AND NOT is_first AND first_is_valid) AS duplicates,
    count(*) FILTER (is_valid AND NOT first_is_valid) AS shadowed
FROM (
    SELECT *, first(is_valid) OVER (PARTITION BY transaction_id ORDER BY arrival_seq) AS first_is_valid
    FROM landed
)
GROUP BY ALL
