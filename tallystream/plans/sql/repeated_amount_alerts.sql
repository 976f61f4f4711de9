SELECT transaction_id, user_id, amount, event_time, repeats AS repeats_in_window
FROM burst_sizes WHERE repeats >= 3
