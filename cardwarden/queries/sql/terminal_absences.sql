WITH present AS (SELECT DISTINCT terminal_id, batch_date FROM terminal_snapshots WHERE terminal_id IS NOT NULL),
missed AS (
    SELECT terminal_id, day, min(batch_date) FILTER (batch_date > day) AS back_on
    FROM present, (SELECT DISTINCT batch_date AS day FROM terminal_snapshots)
    GROUP BY terminal_id, day
    HAVING min(batch_date) < day AND NOT bool_or(batch_date = day)
)
SELECT terminal_id, min(day) AS absent_from, count(*) AS snapshots_missed, back_on FROM missed GROUP BY ALL
