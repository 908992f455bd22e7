WITH cells AS (
    SELECT client_id, batch_date, update_dt,
           unnest(['last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num', 'passport_valid_to',
                   'phone']) AS column_name,
           unnest([last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num, passport_valid_to::VARCHAR,
                   phone]) AS new_value
    FROM kept_clients
)
SELECT client_id, batch_date, column_name, lag(new_value) OVER w AS old_value, new_value,
       update_dt IS NOT DISTINCT FROM lag(update_dt) OVER w AS unmarked
FROM cells
WINDOW w AS (PARTITION BY client_id, column_name ORDER BY batch_date)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
