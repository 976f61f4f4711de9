SELECT error_reason, count(*) AS row_count, row_count / sum(row_count) OVER () AS share
FROM quarantined GROUP BY error_reason
