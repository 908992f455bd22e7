SELECT transaction_id, transaction_date, account_id, valid_to, client_id, passport_num, phone,
       terminal_city, terminal_address
FROM visits_on_the_day
