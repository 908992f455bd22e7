WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY transaction_date, transaction_id) AS place
    FROM operations
), runs AS (
    SELECT transaction_id, card_num, transaction_date AS success_dt, amount AS amount_obtained, 0::BIGINT AS attempts,
           transaction_date AS first_attempt_dt, amount AS first_amount, place
    FROM numbered WHERE is_success
    UNION ALL
    SELECT r.transaction_id, r.card_num, success_dt, amount_obtained, attempts + 1, n.transaction_date, n.amount,
           n.place
    FROM runs r JOIN numbered n ON n.card_num = r.card_num AND n.place = r.place - 1
    WHERE NOT n.is_success AND (attempts = 0 OR n.amount > first_amount)
      AND n.transaction_date >= success_dt - INTERVAL 1200 SECOND
)
SELECT * EXCLUDE (place) FROM runs
WHERE attempts >= 3
QUALIFY attempts = max(attempts) OVER (PARTITION BY transaction_id)
