WITH hits AS (
    SELECT 'fraud_different_cities' AS name, a.transaction_id, a.client_id,
           date_diff('second', a.transaction_date, b.transaction_date) AS seconds_taken
    FROM visits a JOIN visits b ON a.client_id = b.client_id AND a.terminal_city <> b.terminal_city
     AND b.transaction_date > a.transaction_date AND b.transaction_date <= a.transaction_date + INTERVAL 2 HOUR
    UNION ALL SELECT 'fraud_amount_guessing', transaction_id, client_id, seconds_taken FROM guessing_patterns
), settings AS (
    FROM unnest(['fraud_different_cities', 'fraud_amount_guessing']) AS names(rule_name),
         unnest([5, 10, 20, 30, 60, 120]) AS limits(limit_minutes)
)
SELECT rule_name, limit_minutes, count(transaction_id) AS hit_count,
       count(DISTINCT transaction_id) AS operation_count, count(DISTINCT client_id) AS client_count
FROM settings LEFT JOIN hits ON name = rule_name AND seconds_taken <= 60 * limit_minutes
GROUP BY ALL
