SELECT c.client_id, c.passport_num AS passport, blacklist_date, count(DISTINCT h.card_num) AS card_count,
       count(transaction_id) AS operation_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
       max(transaction_date) AS last_dt
FROM current_clients c
JOIN listed USING (passport_num)
LEFT JOIN holders h ON h.client_id = c.client_id
LEFT JOIN operations o ON o.card_num = h.card_num AND is_success AND transaction_day >= blacklist_date
GROUP BY ALL
