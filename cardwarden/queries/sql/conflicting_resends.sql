SELECT r.row_id, r.batch_date, transaction_id, f.row_id AS first_row_id,
       concat_ws(',', IF(r.transaction_date <> f.transaction_date, 'transaction_date', NULL),
                 IF(r.amount <> f.amount, 'amount', NULL), IF(r.card_num <> f.card_num, 'card_num', NULL),
                 IF(r.oper_type <> f.oper_type, 'oper_type', NULL),
                 IF(r.oper_result <> f.oper_result, 'oper_result', NULL),
                 IF(r.terminal_id <> f.terminal_id, 'terminal', NULL)) AS changed_columns,
       (r.amount - f.amount)::DECIMAL(12, 2) AS amount_difference
FROM valid_lines r JOIN operations f USING (transaction_id)
WHERE changed_columns <> ''
