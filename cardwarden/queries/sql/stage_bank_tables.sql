WITH clients AS (
    SELECT *, row_id > min(row_id) OVER (PARTITION BY passport_num) AND passport_num IS NOT NULL AS shares_passport
    FROM kept_clients WHERE batch_date = DATE '2021-03-01'
)
SELECT 'bank_clients' AS source_table, row_id, client_id AS natural_key,
       CASE WHEN client_id IS NULL OR length(client_id) > 10 OR length(passport_num) > 15 OR length(phone) > 16
              OR greatest(length(last_name), length(first_name), length(patronymic)) > 20 THEN 'invalid'
            WHEN row_id NOT IN (SELECT row_id FROM clients) THEN 'duplicate_key'
            WHEN row_id IN (SELECT row_id FROM clients WHERE shares_passport) THEN 'duplicate_passport'
            ELSE 'staged' END AS status
FROM stripped_clients WHERE batch_date = DATE '2021-03-01'
UNION ALL
SELECT 'bank_accounts', row_id, account,
       CASE WHEN row_id NOT IN (SELECT row_id FROM valid_accounts) THEN 'invalid'
            WHEN row_id NOT IN (SELECT row_id FROM kept_accounts) THEN 'duplicate_key' ELSE 'staged' END
FROM bank_accounts WHERE batch_date = DATE '2021-03-01'
UNION ALL
SELECT 'bank_cards', row_id, card_num,
       CASE WHEN row_id NOT IN (SELECT row_id FROM valid_cards) THEN 'invalid'
            WHEN row_id NOT IN (SELECT row_id FROM kept_cards) THEN 'duplicate_key'
            WHEN account NOT IN (SELECT account_id FROM kept_accounts WHERE batch_date = DATE '2021-03-01')
            THEN 'unknown_account' ELSE 'staged' END
FROM stripped_cards WHERE batch_date = DATE '2021-03-01'
