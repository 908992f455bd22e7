WITH changes AS (
    SELECT *, struct_pack(valid_to) AS tracked
    FROM (FROM valid_accounts QUALIFY row_id = min(row_id) OVER (PARTITION BY client_id, account_id, batch_date))
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY client_id, account_id ORDER BY batch_date)
)
SELECT client_id, account_id, valid_to,
       batch_date::VARCHAR AS effective_from,
       coalesce(lead(batch_date) OVER w, DATE '2300-12-31')::VARCHAR AS effective_to,
       (lead(batch_date) OVER w IS NOT NULL)::INT AS deleted_flg
FROM changes
WINDOW w AS (PARTITION BY client_id, account_id ORDER BY batch_date)
