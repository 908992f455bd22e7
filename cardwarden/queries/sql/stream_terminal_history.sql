WITH changes AS (
    SELECT *, struct_pack(terminal_type, terminal_city, terminal_address) AS tracked
    FROM kept_terminals
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY terminal_id ORDER BY batch_date)
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       batch_date::VARCHAR AS effective_from,
       coalesce(lead(batch_date) OVER w, DATE '2300-12-31')::VARCHAR AS effective_to,
       (lead(batch_date) OVER w IS NOT NULL)::INT AS deleted_flg
FROM changes
WINDOW w AS (PARTITION BY terminal_id ORDER BY batch_date)
