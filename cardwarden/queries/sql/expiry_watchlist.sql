SELECT 'passport' AS document, client_id AS document_key, client_id, c.passport_valid_to AS last_valid_day,
       count(transaction_id) AS operation_count, max(transaction_date) AS last_dt
FROM current_clients c LEFT JOIN held_operations USING (client_id)
WHERE c.passport_valid_to BETWEEN DATE '2021-03-01' AND DATE '2021-03-30'
GROUP BY ALL
UNION ALL
SELECT 'contract', account_id, a.client_id, a.valid_to, count(transaction_id), max(transaction_date)
FROM current_accounts a LEFT JOIN held_operations USING (account_id)
WHERE a.valid_to BETWEEN DATE '2021-03-01' AND DATE '2021-03-30'
GROUP BY ALL
