WITH ordered AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY effective_from, version_id) AS next_from
    FROM stored_terminal_dim WHERE effective_from IS NOT NULL AND effective_to IS NOT NULL
), counted AS (
    SELECT *, count(*) FILTER (deleted_flg = 0) OVER (PARTITION BY terminal_id) AS open_count FROM stored_terminal_dim
)
SELECT version_id, terminal_id, 'bad_flag' AS problem FROM counted WHERE deleted_flg NOT IN (0, 1)
UNION ALL SELECT version_id, terminal_id, 'null_time' FROM counted WHERE effective_from IS NULL OR effective_to IS NULL
UNION ALL SELECT version_id, terminal_id, 'empty_span' FROM ordered WHERE effective_to <= effective_from
UNION ALL SELECT version_id, terminal_id, 'gap' FROM ordered WHERE effective_to < next_from
UNION ALL SELECT version_id, terminal_id, 'overlap' FROM ordered WHERE effective_to > next_from
UNION ALL SELECT version_id, terminal_id, 'several_open' FROM counted WHERE deleted_flg = 0 AND open_count > 1
UNION ALL SELECT version_id, terminal_id, 'none_open' FROM counted WHERE open_count = 0
