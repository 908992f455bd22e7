WITH sides(is_after, left_out) AS (VALUES (false, NULL), (true, DATE '2021-02-22')),
snapshots(table_name, natural_key, batch_date, tracked) AS (
    SELECT 'dim_terminals', terminal_id, batch_date, [terminal_type, terminal_city, terminal_address]
    FROM kept_terminals
    UNION ALL SELECT 'dim_cards', card_num, batch_date, [account_id] FROM kept_cards
    UNION ALL SELECT 'dim_accounts', account_id, batch_date, [valid_to::VARCHAR, client_id] FROM kept_accounts
    UNION ALL SELECT 'dim_clients', client_id, batch_date,
        [last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num, passport_valid_to::VARCHAR, phone]
    FROM kept_clients
), changes AS (
    FROM snapshots JOIN sides ON batch_date IS DISTINCT FROM left_out
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY is_after, table_name, natural_key ORDER BY batch_date)
), firsts AS (
    FROM valid_lines JOIN sides ON batch_date IS DISTINCT FROM left_out
    QUALIFY row_number() OVER (PARTITION BY is_after, transaction_id ORDER BY batch_date, row_id) = 1
), contents(is_after, table_name, natural_key, effective_from, content) AS (
    SELECT is_after, table_name, natural_key, batch_date::VARCHAR, list_append(
        tracked, lead(batch_date::VARCHAR) OVER (PARTITION BY is_after, table_name, natural_key ORDER BY batch_date))
    FROM changes
    UNION ALL
    SELECT is_after, 'fact_transactions', transaction_id::VARCHAR, NULL,
           [transaction_date::VARCHAR, amount::VARCHAR, card_num, terminal_id, oper_type, oper_result]
    FROM firsts f
    WHERE EXISTS (FROM valid_cards c WHERE c.card_num = f.card_num AND c.batch_date IS DISTINCT FROM f.left_out)
    UNION ALL
    SELECT is_after, 'fact_passport_blacklist', passport, NULL, [min_by(entry_date, batch_date)::VARCHAR]
    FROM kept_entries JOIN sides ON batch_date IS DISTINCT FROM left_out GROUP BY is_after, passport
)
SELECT table_name, natural_key, effective_from,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_after) THEN 'added' ELSE 'removed' END AS change_type
FROM contents
GROUP BY table_name, natural_key, effective_from HAVING count(*) = count(DISTINCT content)
