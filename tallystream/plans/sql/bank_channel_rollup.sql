SELECT ['bank_channel', 'bank', 'channel', 'total'][grouping(bank, channel) + 1] AS grain,
    bank, channel, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
    sum(greatest(signed, 0))::DOUBLE AS total_deposits,
    sum(greatest(-signed, 0))::DOUBLE AS total_withdrawals
FROM clean GROUP BY CUBE (bank, channel) HAVING count(*) > 0
