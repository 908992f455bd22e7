WITH changes AS (
    SELECT client_id, batch_date AS changed_on, column_name
    FROM (SELECT *, unnest(['passport_num', 'phone']) AS column_name, unnest([passport_num, phone]) AS value
          FROM kept_clients)
    WINDOW w AS (PARTITION BY client_id, column_name ORDER BY batch_date)
    QUALIFY row_number() OVER w > 1 AND value IS DISTINCT FROM lag(value) OVER w AND value <> ''
), observed AS (
    SELECT changes.*, transaction_day, transaction_day >= changed_on AS is_after
    FROM changes LEFT JOIN (SELECT DISTINCT batch_date AS transaction_day FROM card_transactions)
      ON transaction_day BETWEEN changed_on - 7 AND changed_on + 6
)
SELECT client_id, changed_on, column_name,
       (count(DISTINCT transaction_day) FILTER (NOT is_after))::INT AS days_before,
       (sum(coalesce(amount, 0)) FILTER (NOT is_after))::DECIMAL(22, 2) AS spent_before,
       (count(DISTINCT transaction_day) FILTER (is_after))::INT AS days_after,
       (sum(coalesce(amount, 0)) FILTER (is_after))::DECIMAL(22, 2) AS spent_after
FROM observed
LEFT JOIN (FROM operations_on_the_day WHERE is_success AND oper_type IN ('PAYMENT', 'WITHDRAW'))
USING (client_id, transaction_day)
GROUP BY ALL
