WITH counted_once AS (
    SELECT grouping(transaction_day, event_type, terminal_city)::INT AS total_level,
           transaction_day, event_type, terminal_city, client_id, amount
    FROM flagged LEFT JOIN current_terminals USING (terminal_id)
    GROUP BY transaction_id, client_id, amount, CUBE (transaction_day, event_type, terminal_city)
)
SELECT total_level, transaction_day, event_type, terminal_city, count(*) AS operation_count,
       count(DISTINCT client_id) AS client_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM counted_once GROUP BY ALL
