WITH classed AS (
    SELECT raw.batch_date, line.amount,
           CASE WHEN line.row_id IS NULL THEN 'invalid'
                WHEN line.row_id NOT IN (SELECT row_id FROM operations) THEN 'duplicate'
                WHEN line.card_num NOT IN (SELECT card_num FROM valid_cards) THEN 'unknown' ELSE 'loaded' END AS fate
    FROM card_transactions raw LEFT JOIN valid_lines line ON raw.row_id = line.row_id
)
SELECT batch_date, count(*) AS rows_received,
       count(*) FILTER (fate = 'invalid') AS rows_invalid, count(*) FILTER (fate = 'duplicate') AS rows_duplicate,
       count(*) FILTER (fate = 'unknown') AS rows_unknown_card, count(*) FILTER (fate = 'loaded') AS rows_loaded,
       sum(IF(fate = 'duplicate', amount, 0))::DECIMAL(22, 2) AS amount_duplicate,
       sum(IF(fate = 'unknown', amount, 0))::DECIMAL(22, 2) AS amount_unknown_card,
       sum(IF(fate = 'loaded', amount, 0))::DECIMAL(22, 2) AS amount_loaded
FROM classed GROUP BY batch_date
