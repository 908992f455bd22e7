SELECT transaction_id, 'Заблокированный или просроченный паспорт' AS event_type, transaction_date AS event_dt,
       client_id, passport_num AS passport, phone
FROM timely_operations JOIN holders USING (card_num)
WHERE passport_num IN (SELECT passport_num FROM listed) OR passport_valid_to < DATE '2021-03-01'
UNION ALL
SELECT transaction_id, 'Недействующий договор', transaction_date, client_id, passport_num, phone
FROM timely_operations JOIN holders USING (card_num)
WHERE valid_to < DATE '2021-03-01'
