WITH cuts(cut) AS (VALUES (DATE '2021-02-22'), (DATE '2021-03-01')),
cards AS (
    SELECT cut, card_num, account_id FROM kept_cards JOIN cuts ON batch_date <= cut
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY cut, card_num)
), accounts AS (
    SELECT cut, account_id, client_id, valid_to FROM kept_accounts JOIN cuts ON batch_date <= cut
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY cut, account_id)
), clients AS (
    SELECT cut, client_id, passport_num, passport_valid_to FROM kept_clients JOIN cuts ON batch_date <= cut
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY cut, client_id)
), terminals AS (
    SELECT cut, terminal_id, terminal_city FROM kept_terminals JOIN cuts ON batch_date <= cut
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY cut, terminal_id)
), held AS (
    SELECT * FROM operations
    JOIN cards USING (card_num) JOIN accounts USING (cut, account_id) JOIN clients USING (cut, client_id)
    LEFT JOIN terminals USING (cut, terminal_id) LEFT JOIN listed USING (passport_num)
    WHERE batch_date <= cut
), alerts AS (
    SELECT cut, transaction_id, transaction_date, 'Заблокированный или просроченный паспорт' AS event_type
    FROM held WHERE listed_on <= cut OR passport_valid_to < cut
    UNION
    SELECT cut, transaction_id, transaction_date, 'Недействующий договор' FROM held WHERE valid_to < cut
    UNION
    SELECT a.cut, a.transaction_id, a.transaction_date, 'Операции в разных городах'
    FROM held a JOIN held b ON a.cut = b.cut AND a.client_id = b.client_id AND a.terminal_city <> b.terminal_city
     AND b.transaction_date > a.transaction_date AND b.transaction_date <= a.transaction_date + INTERVAL 1 HOUR
    UNION
    SELECT cut, transaction_id, transaction_date, 'Попытка подбора суммы' FROM held
    WINDOW w AS (PARTITION BY cut, card_num ORDER BY transaction_date, transaction_id)
    QUALIFY lag(amount, 2) OVER w > lag(amount) OVER w AND lag(amount) OVER w > amount
        AND NOT lag(is_success, 2) OVER w AND NOT lag(is_success) OVER w AND NOT is_success AND lead(is_success) OVER w
        AND lead(transaction_date) OVER w <= lag(transaction_date, 2) OVER w + INTERVAL 20 MINUTE
)
SELECT transaction_id, event_type, transaction_date AS event_dt,
       IF(min(cut) = DATE '2021-03-01', 'new', 'withdrawn') AS change_type
FROM alerts GROUP BY 1, 2, 3 HAVING count(*) = 1
