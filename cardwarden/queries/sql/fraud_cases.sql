WITH marked AS (
    SELECT *, (transaction_date <= lag(transaction_date) OVER w + INTERVAL 24 HOUR) IS NOT TRUE AS opens
    FROM flagged_once WINDOW w AS (PARTITION BY client_id ORDER BY transaction_date, transaction_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY client_id ORDER BY transaction_date, transaction_id) AS number
    FROM marked
)
SELECT client_id, first(transaction_id ORDER BY transaction_date, transaction_id) AS first_transaction_id,
       min(transaction_date) AS opened_dt, max(transaction_date) AS last_dt, count(*) AS operation_count,
       count(DISTINCT card_num) AS card_count, len(list_distinct(flatten(list(rule_names)))) AS rule_count,
       sum(moved)::DECIMAL(22, 2) AS amount_at_risk
FROM numbered GROUP BY client_id, number
