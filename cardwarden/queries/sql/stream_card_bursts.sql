WITH marked AS (
    SELECT *, (transaction_date <= lag(transaction_date) OVER w + INTERVAL 20 MINUTE) IS NOT TRUE AS opens
    FROM timely_operations WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY card_num ORDER BY transaction_date) AS number FROM marked
)
SELECT card_num, min(transaction_date) AS first_dt, max(transaction_date) AS last_dt, count(*) AS operation_count,
       count(*) FILTER (NOT is_success) AS failure_count
FROM numbered GROUP BY card_num, number HAVING failure_count >= 3
