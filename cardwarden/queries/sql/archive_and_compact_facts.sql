SELECT transaction_id, transaction_date, amount, card_num, terminal_id, oper_type, oper_result,
       IF(batch_date <= DATE '2021-02-24' AND transaction_day < DATE '2021-02-22', 'archive', 'live') AS stored_in
FROM operations
WHERE card_num IN (SELECT card_num FROM valid_cards)
