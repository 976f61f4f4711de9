SELECT transaction_id, 'high_frequency' AS pattern, user_id, event_time
FROM burst_sizes WHERE nearby >= 6
UNION ALL
SELECT transaction_id, 'repeated_amount', user_id, event_time FROM burst_sizes WHERE repeats >= 3
