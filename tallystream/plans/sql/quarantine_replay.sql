SELECT transaction_id, arrival_seq, correction_id, user_id, type, amount, event_time FROM replayed
