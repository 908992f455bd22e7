WITH client_days AS (
    SELECT transaction_day, client_id, len(list_distinct(flatten(list(rule_names)))) AS rule_count,
           count(*) AS operation_count, sum(moved)::DECIMAL(22, 2) AS amount_at_risk
    FROM flagged_once GROUP BY transaction_day, client_id
)
SELECT transaction_day, (row_number() OVER w)::INT AS review_rank, client_id, rule_count, operation_count,
       amount_at_risk
FROM client_days
WINDOW w AS (PARTITION BY transaction_day ORDER BY rule_count DESC, amount_at_risk DESC, client_id)
QUALIFY review_rank <= 10
