SELECT transaction_id, transaction_date, amount::DECIMAL(12, 2) AS amount, card_num, terminal_id, oper_type,
       oper_result,
       batch_date
FROM file_lines
WHERE is_valid AND card_num IN (SELECT card_num FROM valid_cards)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, object_key, line_number) = 1
