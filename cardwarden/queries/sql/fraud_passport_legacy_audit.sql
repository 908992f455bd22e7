SELECT transaction_id, transaction_date AS event_dt, passport_num AS passport,
       transaction_id IN (SELECT transaction_id FROM passport_hits) AS confirmed
FROM held_operations
WHERE passport_num IS NOT NULL OR passport_valid_to < DATE '2021-03-01'
