WITH changes AS (
    SELECT *, struct_pack(last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone)
        AS tracked
    FROM kept_clients
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY client_id ORDER BY batch_date)
)
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
       batch_date::VARCHAR AS effective_from,
       coalesce(lead(batch_date) OVER w, DATE '2300-12-31')::VARCHAR AS effective_to,
       (lead(batch_date) OVER w IS NOT NULL)::INT AS deleted_flg
FROM changes
WINDOW w AS (PARTITION BY client_id ORDER BY batch_date)
