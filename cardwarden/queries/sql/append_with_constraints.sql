WITH outcomes AS (
    SELECT 'dim_terminals' AS table_name, version_id AS row_key,
           CASE WHEN effective_from IS NULL OR effective_from < DATE '2020-09-01' THEN 'inherited'
                WHEN deleted_flg NOT IN (0, 1) THEN 'bad_flag' ELSE 'stored' END AS status
    FROM stored_terminal_dim
    UNION ALL
    SELECT 'fact_passport_blacklist', row_id::VARCHAR,
           CASE WHEN batch_date <= DATE '2021-02-15' THEN 'inherited'
                WHEN min(batch_date) OVER w <= DATE '2021-02-15' THEN 'already_stored'
                WHEN row_number() OVER w > 1 THEN 'repeated' ELSE 'stored' END
    FROM passport_blacklist WHERE entry_date IS NOT NULL AND length(passport) <= 15
    WINDOW w AS (PARTITION BY passport ORDER BY batch_date, row_id)
)
SELECT table_name, row_key,
       bool_or(status NOT IN ('inherited', 'stored')) OVER (PARTITION BY table_name) AS batch_refused, status
FROM outcomes
