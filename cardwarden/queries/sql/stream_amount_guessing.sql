SELECT transaction_id, card_num, transaction_date AS event_dt, lead(transaction_id) OVER w AS success_transaction_id
FROM timely_operations
WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
QUALIFY lag(amount, 2) OVER w > lag(amount) OVER w AND lag(amount) OVER w > amount
    AND NOT lag(is_success, 2) OVER w AND NOT lag(is_success) OVER w AND NOT is_success AND lead(is_success) OVER w
    AND lead(transaction_date) OVER w <= lag(transaction_date, 2) OVER w + INTERVAL 20 MINUTE
