WITH histories AS (
    SELECT user_id, (100 * coalesce(max(start), 0))::BIGINT AS opening,
        list([(100 * signed)::BIGINT, 0, 0] ORDER BY arrival_seq) AS moves
    FROM clean LEFT JOIN starts USING (user_id) GROUP BY user_id
),
-- The state is the balance, the number of declines and the declined cents.
outcomes AS (
    SELECT user_id, len(moves) AS lines, list_reduce([[opening, 0, 0]] || moves, lambda state, move:
        IF(move[1] < 0 AND state[1] + move[1] < 0,
           [state[1], state[2] + 1, state[3] - move[1]],
           [state[1] + move[1], state[2], state[3]])) AS outcome
    FROM histories
)
SELECT user_id, outcome[1] / 100 AS final_balance, lines - outcome[2] AS accepted_count,
    outcome[2] AS declined_count, outcome[3] / 100 AS declined_amount
FROM outcomes
