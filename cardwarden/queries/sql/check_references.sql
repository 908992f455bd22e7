SELECT relation, missing_key, count(*) AS row_count, min(batch_date) AS first_batch_date
FROM (
    SELECT 'card_account', account_id, batch_date
    FROM valid_cards ANTI JOIN kept_accounts USING (account_id, batch_date)
    UNION ALL
    SELECT 'account_client', client_id, batch_date
    FROM valid_accounts ANTI JOIN kept_clients USING (client_id, batch_date)
    UNION ALL
    SELECT 'transaction_card', card_num, batch_date FROM valid_lines ANTI JOIN kept_cards USING (card_num)
    UNION ALL
    SELECT 'transaction_terminal', terminal_id, batch_date FROM valid_lines ANTI JOIN kept_terminals USING (terminal_id)
) AS orphans(relation, missing_key, batch_date)
GROUP BY ALL
