WITH cuts(cut) AS (VALUES (DATE '2021-02-21'), (DATE '2021-02-22')), hits AS (
    SELECT cut, event_type, h.transaction_id, later_transaction_id, event_dt
    FROM city_hits h
    JOIN operations a ON a.transaction_id = h.transaction_id
    JOIN operations b ON b.transaction_id = h.later_transaction_id
    JOIN cuts ON greatest(a.batch_date, b.batch_date) <= cut
    UNION ALL
    SELECT cut, 'Попытка подбора суммы', transaction_id, NULL, transaction_date
    FROM held_operations JOIN cuts ON batch_date <= cut
    WINDOW w AS (PARTITION BY cut, card_num ORDER BY transaction_date, transaction_id)
    QUALIFY lag(amount, 2) OVER w > lag(amount) OVER w AND lag(amount) OVER w > amount
        AND NOT lag(is_success, 2) OVER w AND NOT lag(is_success) OVER w AND NOT is_success AND lead(is_success) OVER w
        AND lead(transaction_date) OVER w <= lag(transaction_date, 2) OVER w + INTERVAL 20 MINUTE
)
SELECT event_type, transaction_id, later_transaction_id, event_dt,
       IF(min(cut) = DATE '2021-02-22', 'added', 'withdrawn') AS change_type
FROM hits GROUP BY 1, 2, 3, 4 HAVING count(*) = 1
