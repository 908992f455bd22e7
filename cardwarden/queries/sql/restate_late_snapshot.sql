WITH changes AS (
    SELECT is_new, terminal_id, batch_date, [terminal_type, terminal_city, terminal_address] AS tracked
    FROM (SELECT *, unnest([false, true]) AS is_new FROM kept_terminals)
    WHERE is_new OR batch_date <> DATE '2021-02-20'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY is_new, terminal_id ORDER BY batch_date)
), versions AS (
    SELECT is_new, terminal_id, batch_date::VARCHAR AS effective_from,
           coalesce(lead(batch_date) OVER w, DATE '2300-12-31')::VARCHAR AS effective_to
    FROM changes WINDOW w AS (PARTITION BY is_new, terminal_id ORDER BY batch_date)
), ends AS (
    SELECT terminal_id, effective_from, max(effective_to) FILTER (NOT is_new) AS old_effective_to,
           max(effective_to) FILTER (is_new) AS new_effective_to
    FROM versions GROUP BY ALL
)
SELECT terminal_id, effective_from,
       CASE WHEN old_effective_to IS NULL THEN 'added' WHEN new_effective_to IS NULL THEN 'removed'
            ELSE 'redated' END AS change_type,
       old_effective_to, new_effective_to
FROM ends WHERE old_effective_to IS DISTINCT FROM new_effective_to
