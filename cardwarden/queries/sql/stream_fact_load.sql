SELECT transaction_id, transaction_date, amount, card_num, terminal_id, oper_type, oper_result, batch_date
FROM timely_operations
WHERE card_num IN (SELECT card_num FROM valid_cards)
