WITH limits(source_table, row_id, column_name, raw_value, max_length) AS (
    SELECT 'card_transactions', row_id, unnest(['card_num', 'oper_type', 'oper_result', 'terminal']),
           unnest([card_num, oper_type, oper_result, terminal]), 20
    FROM card_transactions
    UNION ALL
    SELECT 'terminal_snapshots', row_id, unnest(['terminal_id', 'terminal_type', 'terminal_city', 'terminal_address']),
           unnest([terminal_id, terminal_type, terminal_city, terminal_address]), unnest([20, 20, 50, 255])
    FROM terminal_snapshots
    UNION ALL
    SELECT 'bank_clients', row_id, unnest(['client_id', 'last_name', 'first_name', 'patronymic', 'phone']),
           unnest([client_id, last_name, first_name, patronymic, phone]), unnest([10, 20, 20, 20, 16])
    FROM bank_clients
    UNION ALL
    SELECT 'bank_accounts', row_id, unnest(['account', 'client']), unnest([account, client]), unnest([20, 10])
    FROM bank_accounts
    UNION ALL SELECT 'bank_cards', row_id, 'account', account, 20 FROM bank_cards
    UNION ALL SELECT 'passport_blacklist', row_id, 'passport', passport, 15 FROM passport_blacklist
)
SELECT source_table, row_id, column_name, raw_value, 'too_long' AS reason
FROM limits WHERE length(raw_value) > max_length
UNION ALL
SELECT 'bank_cards', row_id, 'card_num', raw.card_num, 'too_long'
FROM bank_cards raw JOIN stripped_cards clean USING (row_id) WHERE length(clean.card_num) > 20
UNION ALL
SELECT 'bank_clients', row_id, 'passport_num', raw.passport_num, 'too_long'
FROM bank_clients raw JOIN stripped_clients clean USING (row_id) WHERE length(clean.passport_num) > 15
UNION ALL
SELECT 'card_transactions', row_id, 'transaction_date', raw.transaction_date, 'bad_format'
FROM card_transactions raw JOIN parsed_lines clean USING (row_id)
WHERE raw.transaction_date IS NOT NULL AND clean.transaction_date IS NULL
UNION ALL
SELECT 'card_transactions', row_id, 'amount', raw.amount,
       IF(regexp_full_match(raw.amount, '-?[0-9]+([,.][0-9]+)?'), 'out_of_range', 'bad_format')
FROM card_transactions raw JOIN parsed_lines clean USING (row_id)
WHERE raw.amount IS NOT NULL AND (abs(clean.amount) < 100000000) IS NOT TRUE
