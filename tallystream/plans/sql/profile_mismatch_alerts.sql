WITH judged AS (
    SELECT transaction_id, t.user_id, t.bank, t.account_number, profile_id,
        CASE WHEN profile_id IS NULL THEN 'no_profile'
             WHEN t.bank IS DISTINCT FROM p.bank THEN 'other_bank'
             WHEN t.account_number IS DISTINCT FROM p.account_number THEN 'other_account'
        END AS finding
    FROM dated t LEFT JOIN user_profiles p
        ON p.user_id = t.user_id AND epoch_us(valid_from) <= epoch_us(event_time)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY valid_from DESC, profile_id DESC) = 1
)
SELECT * FROM judged WHERE finding IS NOT NULL
