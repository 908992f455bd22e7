SELECT source_table, column_name, batch_date, key_value, count(*) AS row_count, min(row_id) AS first_row_id
FROM (
    SELECT 'card_transactions', 'transaction_id', batch_date, transaction_id::VARCHAR, row_id FROM card_transactions
    UNION ALL SELECT 'terminal_snapshots', 'terminal_id', batch_date, terminal_id, row_id FROM terminal_snapshots
    UNION ALL SELECT 'passport_blacklist', 'passport', batch_date, passport, row_id FROM passport_blacklist
    UNION ALL SELECT 'bank_accounts', 'account', batch_date, account, row_id FROM bank_accounts
    UNION ALL SELECT 'bank_cards', 'card_num', batch_date, card_num, row_id FROM stripped_cards
    UNION ALL SELECT 'bank_clients', 'client_id', batch_date, client_id, row_id FROM bank_clients
    UNION ALL SELECT 'bank_clients', 'passport_num', batch_date, passport_num, row_id FROM stripped_clients
) AS claims(source_table, column_name, batch_date, key_value, row_id)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
