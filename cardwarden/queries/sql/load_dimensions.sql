WITH snapshots AS (
    SELECT 'terminals' AS dimension, terminal_id AS natural_key, row_id, batch_date,
           [terminal_type, terminal_city, terminal_address] AS tracked
    FROM kept_terminals
    UNION ALL
    SELECT 'clients', client_id, row_id, batch_date,
           [last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num, passport_valid_to::VARCHAR, phone]
    FROM kept_clients
    UNION ALL SELECT 'accounts', account_id, row_id, batch_date, [valid_to::VARCHAR, client_id] FROM kept_accounts
    UNION ALL SELECT 'cards', card_num, row_id, batch_date, [account_id] FROM kept_cards
), changes AS (
    SELECT *, 'dim_' || dimension AS name, batch_date || ' 00:00:00' AS opened FROM snapshots
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY dimension, natural_key ORDER BY batch_date)
)
SELECT dimension, natural_key, row_id AS source_row_id,
       batch_date::VARCHAR AS effective_from,
       coalesce(lead(batch_date) OVER w, DATE '2300-12-31')::VARCHAR AS effective_to,
       (lead(batch_date) OVER w IS NOT NULL)::INT AS deleted_flg,
       regexp_replace(
           md5(array_to_string([length(part) || ':' || part FOR part IN [name, natural_key, opened]], '')),
           '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS version_id
FROM changes
WINDOW w AS (PARTITION BY dimension, natural_key ORDER BY batch_date)
