SELECT transaction_id, transaction_date, amount, card_num, account_id, valid_to, client_id, passport_num, fio,
       terminal_id, terminal_city, terminal_address, blacklist_date
FROM visits LEFT JOIN listed USING (passport_num)
