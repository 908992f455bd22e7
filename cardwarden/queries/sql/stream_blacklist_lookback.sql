SELECT transaction_id, transaction_date AS event_dt, client_id, passport_num AS passport, blacklist_date,
       listed_on AS raised_on
FROM held_operations JOIN listed USING (passport_num)
WHERE transaction_day >= blacklist_date
