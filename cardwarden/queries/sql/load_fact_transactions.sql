SELECT regexp_replace(
           md5(array_to_string([length(part) || ':' || part FOR part IN ['transaction', transaction_id::VARCHAR]], '')),
           '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS fact_id,
       transaction_id, transaction_date, amount, card_num, terminal_id, oper_type, oper_result
FROM operations
WHERE card_num IN (SELECT card_num FROM valid_cards)
