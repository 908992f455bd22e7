SELECT * FROM (
    SELECT 'card_transactions', row_id, 'transaction_id' FROM card_transactions WHERE transaction_id IS NULL
    UNION ALL SELECT 'card_transactions', row_id, 'transaction_date'
              FROM card_transactions WHERE transaction_date IS NULL
    UNION ALL SELECT 'card_transactions', row_id, 'amount' FROM card_transactions WHERE amount IS NULL
    UNION ALL SELECT 'card_transactions', row_id, 'card_num' FROM card_transactions WHERE card_num IS NULL
    UNION ALL SELECT 'card_transactions', row_id, 'oper_type' FROM card_transactions WHERE oper_type IS NULL
    UNION ALL SELECT 'card_transactions', row_id, 'oper_result' FROM card_transactions WHERE oper_result IS NULL
    UNION ALL SELECT 'card_transactions', row_id, 'terminal' FROM card_transactions WHERE terminal IS NULL
    UNION ALL SELECT 'terminal_snapshots', row_id, 'terminal_id' FROM terminal_snapshots WHERE terminal_id IS NULL
    UNION ALL SELECT 'terminal_snapshots', row_id, 'terminal_type' FROM terminal_snapshots WHERE terminal_type IS NULL
    UNION ALL SELECT 'terminal_snapshots', row_id, 'terminal_city' FROM terminal_snapshots WHERE terminal_city IS NULL
    UNION ALL SELECT 'terminal_snapshots', row_id, 'terminal_address'
              FROM terminal_snapshots WHERE terminal_address IS NULL
    UNION ALL SELECT 'passport_blacklist', row_id, 'entry_date' FROM passport_blacklist WHERE entry_date IS NULL
    UNION ALL SELECT 'passport_blacklist', row_id, 'passport' FROM passport_blacklist WHERE passport IS NULL
    UNION ALL SELECT 'bank_clients', row_id, 'client_id' FROM bank_clients WHERE client_id IS NULL
    UNION ALL SELECT 'bank_accounts', row_id, 'account' FROM bank_accounts WHERE account IS NULL
    UNION ALL SELECT 'bank_accounts', row_id, 'client' FROM bank_accounts WHERE client IS NULL
    UNION ALL SELECT 'bank_cards', row_id, 'card_num' FROM stripped_cards WHERE card_num IS NULL
    UNION ALL SELECT 'bank_cards', row_id, 'account' FROM stripped_cards WHERE account IS NULL
) AS missing(source_table, row_id, column_name)
