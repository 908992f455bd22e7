WITH distinct_starts AS (
    SELECT *, [terminal_type, terminal_city, terminal_address] AS tracked FROM stored_terminal_dim
    WHERE effective_from IS NOT NULL
    QUALIFY version_id = max(version_id) OVER (PARTITION BY terminal_id, effective_from)
), changes AS (
    SELECT *, effective_from AS opened_at FROM distinct_starts
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY terminal_id ORDER BY effective_from)
)
SELECT version_id, terminal_id, terminal_type, terminal_city, terminal_address,
       strftime(opened_at, '%Y-%m-%d %H:%M:%S.%f') AS effective_from,
       strftime(coalesce(lead(opened_at) OVER w, TIMESTAMP '2300-12-31'), '%Y-%m-%d %H:%M:%S.%f') AS effective_to,
       (lead(opened_at) OVER w IS NOT NULL)::INT AS deleted_flg
FROM changes
WINDOW w AS (PARTITION BY terminal_id ORDER BY opened_at)
