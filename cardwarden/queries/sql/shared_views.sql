-- The terms that the other statements in this folder share. A view may use only those above it.

CREATE VIEW parsed_lines AS
SELECT row_id, batch_date, transaction_id, card_num, oper_type, oper_result, terminal AS terminal_id,
       CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND transaction_date NOT LIKE '0000%'
            THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS transaction_date,
       CASE WHEN regexp_full_match(amount, '-?[0-9]+([,.][0-9]+)?')
            THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(12, 2)) END AS amount
FROM card_transactions;

CREATE VIEW valid_lines AS
SELECT *, transaction_date::DATE AS transaction_day, oper_result = 'SUCCESS' AS is_success
FROM parsed_lines
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND abs(amount) < 100000000
  AND length(card_num) <= 20 AND length(oper_type) <= 20 AND length(oper_result) <= 20 AND length(terminal_id) <= 20;

CREATE VIEW operations AS
SELECT * FROM valid_lines QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, row_id) = 1;

CREATE VIEW timely_operations AS
SELECT * FROM valid_lines
WHERE batch_date - transaction_day BETWEEN 0 AND 3
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, row_id) = 1;

CREATE VIEW stripped_cards AS
SELECT * REPLACE (regexp_replace(nullif(card_num, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS card_num)
FROM bank_cards;

CREATE VIEW stripped_clients AS
SELECT * REPLACE (
    regexp_replace(nullif(passport_num, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS passport_num)
FROM bank_clients;

CREATE VIEW valid_cards AS
SELECT row_id, batch_date, card_num, account AS account_id
FROM stripped_cards WHERE length(card_num) <= 20 AND length(account) <= 20;

CREATE VIEW valid_accounts AS
SELECT row_id, batch_date, account AS account_id, valid_to, client AS client_id
FROM bank_accounts WHERE length(account) <= 20 AND length(client) <= 10;

CREATE VIEW kept_cards AS
SELECT * FROM valid_cards QUALIFY row_id = min(row_id) OVER (PARTITION BY card_num, batch_date);

CREATE VIEW kept_accounts AS
SELECT * FROM valid_accounts QUALIFY row_id = min(row_id) OVER (PARTITION BY account_id, batch_date);

CREATE VIEW kept_clients AS
SELECT * FROM stripped_clients
WHERE length(client_id) <= 10
  AND (length(last_name) > 20 OR length(first_name) > 20 OR length(patronymic) > 20
       OR length(passport_num) > 15 OR length(phone) > 16) IS NOT TRUE
QUALIFY row_id = min(row_id) OVER (PARTITION BY client_id, batch_date);

CREATE VIEW kept_terminals AS
SELECT * FROM terminal_snapshots
WHERE length(terminal_id) <= 20 AND length(terminal_type) <= 20
  AND length(terminal_city) <= 50 AND length(terminal_address) <= 255
QUALIFY row_id = min(row_id) OVER (PARTITION BY terminal_id, batch_date);

CREATE VIEW kept_entries AS
SELECT * FROM passport_blacklist
WHERE entry_date IS NOT NULL AND length(passport) <= 15
QUALIFY row_id = min(row_id) OVER (PARTITION BY passport, batch_date);

CREATE VIEW listed AS
SELECT passport AS passport_num, entry_date AS blacklist_date, batch_date AS listed_on
FROM kept_entries QUALIFY batch_date = min(batch_date) OVER (PARTITION BY passport);

CREATE VIEW current_cards AS
SELECT card_num, account_id FROM kept_cards QUALIFY batch_date = max(batch_date) OVER (PARTITION BY card_num);

CREATE VIEW current_accounts AS
SELECT * EXCLUDE (row_id, batch_date)
FROM kept_accounts QUALIFY batch_date = max(batch_date) OVER (PARTITION BY account_id);

CREATE VIEW current_clients AS
SELECT * EXCLUDE (row_id, batch_date), concat(last_name, ' ', first_name, ' ', patronymic) AS fio
FROM kept_clients QUALIFY batch_date = max(batch_date) OVER (PARTITION BY client_id);

CREATE VIEW current_terminals AS
SELECT * EXCLUDE (row_id, batch_date)
FROM kept_terminals QUALIFY batch_date = max(batch_date) OVER (PARTITION BY terminal_id);

CREATE VIEW holders AS
SELECT * FROM current_cards JOIN current_accounts USING (account_id) JOIN current_clients USING (client_id);

CREATE VIEW held_operations AS
SELECT * FROM operations JOIN holders USING (card_num);

CREATE VIEW visits AS
SELECT * FROM held_operations JOIN current_terminals USING (terminal_id);

CREATE VIEW operations_on_the_day AS
SELECT o.*, k.account_id, a.valid_to, a.client_id, c.client_id IS NOT NULL AS has_holder,
       c.passport_num, c.passport_valid_to, c.phone
FROM operations o
ASOF LEFT JOIN kept_cards k ON o.card_num = k.card_num AND o.transaction_day >= k.batch_date
ASOF LEFT JOIN kept_accounts a ON k.account_id = a.account_id AND o.transaction_day >= a.batch_date
ASOF LEFT JOIN kept_clients c ON a.client_id = c.client_id AND o.transaction_day >= c.batch_date;

CREATE VIEW visits_on_the_day AS
SELECT o.*, t.terminal_city, t.terminal_address
FROM operations_on_the_day o
ASOF LEFT JOIN kept_terminals t ON o.terminal_id = t.terminal_id AND o.transaction_day >= t.batch_date;

CREATE VIEW passport_hits AS
SELECT transaction_id, transaction_date AS event_dt, passport_num AS passport, last_name || ' ' || first_name AS fio,
       phone, 'Заблокированный или просроченный паспорт' AS event_type, DATE '2021-03-01' AS report_dt
FROM held_operations
WHERE passport_num IN (SELECT passport_num FROM listed) OR passport_valid_to < DATE '2021-03-01';

CREATE VIEW contract_hits AS
SELECT transaction_id, transaction_date AS event_dt, passport_num AS passport, fio, phone,
       'Недействующий договор' AS event_type, DATE '2021-03-01' AS report_dt
FROM held_operations WHERE valid_to < DATE '2021-03-01';

CREATE VIEW city_hits AS
SELECT a.transaction_id, b.transaction_id AS later_transaction_id, a.transaction_date AS event_dt,
       a.passport_num AS passport, a.fio, a.phone, 'Операции в разных городах' AS event_type,
       DATE '2021-03-01' AS report_dt,
       a.terminal_address AS source_terminal_address, b.terminal_address AS destination_terminal_address
FROM visits a JOIN visits b
  ON a.client_id = b.client_id AND a.terminal_city <> b.terminal_city
 AND b.transaction_date > a.transaction_date AND b.transaction_date <= a.transaction_date + INTERVAL 1 HOUR;

CREATE VIEW guessing_patterns AS
SELECT *, date_diff('second', lag(transaction_date, 2) OVER w, lead(transaction_date) OVER w) AS seconds_taken
FROM held_operations
WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
QUALIFY lag(amount, 2) OVER w > lag(amount) OVER w AND lag(amount) OVER w > amount
    AND NOT lag(is_success, 2) OVER w AND NOT lag(is_success) OVER w AND NOT is_success AND lead(is_success) OVER w;

CREATE VIEW guessing_hits AS
SELECT transaction_id, transaction_date AS event_dt, passport_num AS passport, fio, phone,
       'Попытка подбора суммы' AS event_type, DATE '2021-03-01' AS report_dt
FROM guessing_patterns WHERE seconds_taken <= 1200;

CREATE VIEW flagged AS
SELECT * FROM (
    SELECT 'fraud_passport' AS rule_name, event_type, transaction_id FROM passport_hits
    UNION SELECT 'fraud_contract', event_type, transaction_id FROM contract_hits
    UNION SELECT 'fraud_different_cities', event_type, transaction_id FROM city_hits
    UNION SELECT 'fraud_amount_guessing', event_type, transaction_id FROM guessing_hits
) JOIN held_operations USING (transaction_id);

CREATE VIEW flagged_once AS
SELECT transaction_id, transaction_date, transaction_day, client_id, card_num,
       IF(is_success, amount, 0) AS moved, list(rule_name) AS rule_names
FROM flagged GROUP BY ALL;

CREATE VIEW verdicts AS
SELECT transaction_id, bool_or(is_fraud) AS is_fraud FROM fraud_labels GROUP BY ALL;

CREATE VIEW transaction_files AS
SELECT * FROM (
    SELECT object_key,
           try_strptime(regexp_extract(object_key, '^[^/]*/transactions_([0-9]{8})\.txt$', 1), '%d%m%Y')::DATE
               AS batch_date,
           regexp_split_to_array(ltrim(TRY(decode(file_bytes)), chr(65279)), '\r?\n') AS lines
    FROM landing_files)
WHERE batch_date IS NOT NULL
  AND lines[1] = 'transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal';

CREATE VIEW file_fields AS
SELECT object_key, batch_date, line_number,
       CASE WHEN regexp_full_match(line || ';', '(("([^"]|"")*"|[^";][^;]*|);){7}')
            THEN [nullif(IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
                  FOR field IN regexp_extract_all(line || ';', '("([^"]|"")*"|[^;]*);', 1)] END AS fields
FROM (SELECT object_key, batch_date, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
      FROM transaction_files)
WHERE line_number > 1 AND line <> '';

CREATE VIEW file_lines AS
SELECT object_key, batch_date, line_number,
       CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS transaction_id,
       CASE WHEN regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND fields[2] NOT LIKE '0000%'
            THEN try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') END AS transaction_date,
       CASE WHEN regexp_full_match(fields[3], '-?[0-9]+([,.][0-9]+)?')
            THEN TRY_CAST(TRY_CAST(replace(fields[3], ',', '.') AS DECIMAL(12, 2)) AS DECIMAL(10, 2)) END AS amount,
       fields[4] AS card_num, fields[7] AS terminal_id, fields[5] AS oper_type, fields[6] AS oper_result,
       (transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL AND length(card_num) <= 20
        AND length(oper_type) <= 20 AND length(oper_result) <= 20 AND length(terminal_id) <= 20) IS TRUE AS is_valid
FROM file_fields;

CREATE VIEW client_ties AS
WITH links AS (
    SELECT client_id, 'passport' AS kind, passport_num AS value FROM kept_clients
    UNION SELECT client_id, 'phone', phone FROM kept_clients
    UNION SELECT client_id, 'account', account_id FROM kept_accounts SEMI JOIN kept_clients USING (client_id)
)
SELECT DISTINCT a.client_id, b.client_id AS neighbour FROM links a JOIN links b USING (kind, value) WHERE value <> '';
