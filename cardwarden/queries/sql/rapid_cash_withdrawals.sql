WITH cash AS (
    SELECT *, row_number() OVER w AS place, lag(transaction_date, 2) OVER w AS run_start
    FROM operations WHERE is_success AND oper_type = 'WITHDRAW'
    WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
), runs AS (
    SELECT card_num, place, run_start > lag(transaction_date) OVER (PARTITION BY card_num ORDER BY place) AS opens
    FROM cash WHERE transaction_date <= run_start + INTERVAL 30 MINUTE
), members AS (
    SELECT DISTINCT card_num, episode, unnest([place - 2, place - 1, place]) AS place
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY place) AS episode FROM runs)
)
SELECT card_num, min(transaction_date) AS first_dt, max(transaction_date) AS last_dt, count(*) AS withdrawal_count,
       sum(amount)::DECIMAL(22, 2) AS amount_withdrawn
FROM cash JOIN members USING (card_num, place)
GROUP BY card_num, episode
