WITH open_versions AS (
    SELECT version_id, terminal_id, effective_from, [terminal_type, terminal_city, terminal_address] AS stored
    FROM stored_terminal_dim WHERE deleted_flg = 0
    QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY effective_from DESC NULLS LAST, version_id DESC) = 1
), opened AS (
    SELECT *, batch_date::TIMESTAMP AS opened_at, [terminal_type, terminal_city, terminal_address] AS tracked
    FROM kept_terminals LEFT JOIN open_versions USING (terminal_id)
    WHERE effective_from IS NULL OR opened_at > effective_from
    QUALIFY tracked IS DISTINCT FROM coalesce(lag(tracked) OVER (PARTITION BY terminal_id ORDER BY batch_date), stored)
), merged AS (
    SELECT version_id AS stored_version_id, terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
           coalesce(closed_at, effective_to) AS effective_to, IF(closed_at IS NULL, deleted_flg, 1) AS deleted_flg
    FROM stored_terminal_dim
    LEFT JOIN (SELECT version_id, min(opened_at) AS closed_at FROM opened GROUP BY ALL) USING (version_id)
    UNION ALL
    SELECT NULL, terminal_id, terminal_type, terminal_city, terminal_address, opened_at,
           coalesce(lead(opened_at) OVER w, TIMESTAMP '2300-12-31'), (lead(opened_at) OVER w IS NOT NULL)::INT
    FROM opened WINDOW w AS (PARTITION BY terminal_id ORDER BY opened_at)
)
SELECT * REPLACE (strftime(effective_from, '%Y-%m-%d %H:%M:%S.%f') AS effective_from,
                  strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') AS effective_to)
FROM merged
