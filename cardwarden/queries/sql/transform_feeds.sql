SELECT 'transactions' AS feed, 'transaction_id' AS column_name, 1 AS column_position, count(*) AS row_count,
       count(*) - count(transaction_id) AS null_count
FROM card_transactions
UNION ALL SELECT 'transactions', 'transaction_date', 2, count(*), count(*) - count(transaction_date)
          FROM card_transactions
UNION ALL SELECT 'transactions', 'amount', 3, count(*), count(*) - count(amount) FROM card_transactions
UNION ALL SELECT 'transactions', 'card_num', 4, count(*), count(*) - count(card_num) FROM card_transactions
UNION ALL SELECT 'transactions', 'oper_type', 5, count(*), count(*) - count(oper_type) FROM card_transactions
UNION ALL SELECT 'transactions', 'oper_result', 6, count(*), count(*) - count(oper_result) FROM card_transactions
UNION ALL SELECT 'transactions', 'terminal', 7, count(*), count(*) - count(terminal) FROM card_transactions
UNION ALL SELECT 'passport_blacklist', 'date', 1, count(*), count(*) - count(entry_date) FROM passport_blacklist
UNION ALL SELECT 'passport_blacklist', 'passport', 2, count(*), count(*) - count(passport) FROM passport_blacklist
