SELECT transaction_id, user_id, event_time, nearby AS events_in_window
FROM burst_sizes WHERE nearby >= 6
