SELECT transaction_id, user_id, amount,
    CASE WHEN is_fraud THEN 'confirmed' WHEN NOT is_fraud THEN 'cleared' ELSE 'open' END AS status,
    review_id
FROM alerted LEFT JOIN verdicts USING (transaction_id)
