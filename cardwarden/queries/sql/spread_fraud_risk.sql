WITH RECURSIVE ties AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY from_type, from_key) AS share
    FROM (SELECT 'card', card_num, 'terminal', terminal_id FROM operations
          UNION ALL SELECT 'terminal', terminal_id, 'card', card_num FROM operations
    ) AS both_ways(from_type, from_key, to_type, to_key)
    GROUP BY 1, 2, 3, 4
), seeds AS (
    SELECT 'card' AS to_type, card_num AS to_key, 1 / count(*) OVER () AS start_value
    FROM operations JOIN verdicts USING (transaction_id) WHERE is_fraud GROUP BY card_num
), risks AS (
    SELECT DISTINCT 0 AS step, to_type AS node_type, to_key AS node_key, coalesce(start_value, 0) AS risk
    FROM ties LEFT JOIN seeds USING (to_type, to_key)
    UNION ALL
    SELECT step + 1, to_type, to_key, 0.15 * coalesce(max(start_value), 0) + 0.85 * sum(risk * share)
    FROM risks JOIN ties ON from_type = node_type AND from_key = node_key LEFT JOIN seeds USING (to_type, to_key)
    WHERE step < 10
    GROUP BY step, to_type, to_key
)
SELECT node_type, node_key, risk FROM risks WHERE step = 10
