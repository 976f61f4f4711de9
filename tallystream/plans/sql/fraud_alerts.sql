SELECT transaction_id, user_id, user_name, bank, type, amount, currency, channel, description,
    fraud_reason
FROM alerted
