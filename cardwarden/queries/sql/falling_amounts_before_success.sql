SELECT transaction_id, card_num, transaction_date, amount, lag(amount) OVER w AS previous_amount,
       lag(amount, 2) OVER w AS second_previous_amount, lag(transaction_date) OVER w AS previous_date
FROM operations
WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
QUALIFY second_previous_amount > previous_amount AND previous_amount > amount AND lead(is_success) OVER w
