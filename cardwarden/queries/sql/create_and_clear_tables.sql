SELECT 'stg_transactions' AS table_name, count(DISTINCT (transaction_id, batch_date)) AS rows_before, 0 AS rows_after
FROM valid_lines
UNION ALL SELECT 'stg_terminals', count(*), 0 FROM kept_terminals
UNION ALL SELECT 'stg_passport_blacklist', count(*), 0 FROM kept_entries
UNION ALL SELECT 'stg_clients', count(*), 0 FROM kept_clients
UNION ALL SELECT 'stg_accounts', count(*), 0 FROM kept_accounts
UNION ALL SELECT 'stg_cards', count(*), 0 FROM kept_cards
UNION ALL SELECT 'dim_terminals', count(*), count(*) FROM stored_terminal_dim
UNION ALL SELECT unnest(['dim_clients', 'dim_accounts', 'dim_cards',
                         'fact_transactions', 'fact_passport_blacklist', 'rep_fraud']), 0, 0
