WITH facts AS (
    FROM operations WHERE card_num IN (SELECT card_num FROM valid_cards)
), mended AS (
    SELECT * REPLACE (
        regexp_replace(transaction_date, '^(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)$', '\3-\2-\1 \4:00') AS transaction_date,
        replace(amount, ' ', '') AS amount,
        IF(regexp_full_match(card_num, ' *([0-9] *){16}'),
           array_to_string(regexp_extract_all(replace(card_num, ' ', ''), '....'), ' '), card_num) AS card_num)
    FROM card_transactions
    WHERE row_id NOT IN (SELECT row_id FROM valid_lines)
       OR row_id IN (SELECT row_id FROM operations EXCEPT SELECT row_id FROM facts)
), parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              AND transaction_date NOT LIKE '0000%'
             THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS transaction_date,
        CASE WHEN regexp_full_match(amount, '-?[0-9]+([,.][0-9]+)?')
             THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(12, 2)) END AS amount)
    FROM mended
), screened AS (
    SELECT *, CASE WHEN (transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND abs(amount) < 100000000
                         AND length(card_num) <= 20 AND length(oper_type) <= 20 AND length(oper_result) <= 20
                         AND length(terminal) <= 20) IS NOT TRUE THEN 'invalid'
                   WHEN card_num NOT IN (SELECT card_num FROM valid_cards) THEN 'unknown_card' END AS fault
    FROM parsed
), judged AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN transaction_id IN (SELECT transaction_id FROM facts)
                     OR row_number() OVER (PARTITION BY fault, transaction_id ORDER BY batch_date, row_id) > 1
                   THEN 'duplicate' ELSE 'recovered' END AS status
    FROM screened
)
SELECT row_id, transaction_id, status, IF(status = 'recovered', transaction_date, NULL) AS transaction_date,
       IF(status = 'recovered', amount, NULL) AS amount, IF(status = 'recovered', card_num, NULL) AS card_num
FROM judged
