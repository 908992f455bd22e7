WITH days AS (SELECT batch_date AS day FROM bank_cards UNION SELECT batch_date FROM bank_accounts),
changes AS (
    SELECT d.card_num, d.day, a.client_id
    FROM (SELECT DISTINCT card_num, day FROM kept_cards, days) d
    ASOF LEFT JOIN kept_cards k ON d.card_num = k.card_num AND d.day >= k.batch_date
    ASOF LEFT JOIN kept_accounts a ON k.account_id = a.account_id AND d.day >= a.batch_date
    QUALIFY a.client_id IS DISTINCT FROM lag(a.client_id) OVER (PARTITION BY d.card_num ORDER BY d.day)
)
SELECT card_num, client_id, day::VARCHAR AS effective_from,
       coalesce(lead(day) OVER (PARTITION BY card_num ORDER BY day), DATE '2300-12-31')::VARCHAR AS effective_to
FROM changes
QUALIFY client_id IS NOT NULL
