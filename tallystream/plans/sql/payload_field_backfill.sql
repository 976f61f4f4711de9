SELECT transaction_id, user_id,
    IF(json_valid(raw_payload), raw_payload, NULL) ->> '$.device_id' AS device_id
FROM clean
