WITH medians AS (
    SELECT user_id, list_sort(list(money))[(count(*) + 1) // 2] AS middle
    FROM clean GROUP BY user_id HAVING count(*) >= 10
)
SELECT transaction_id, user_id, type, amount, middle::DOUBLE AS median_amount
FROM clean JOIN medians USING (user_id) WHERE money > 10 * middle
