WITH placed AS (
    SELECT * FROM timely_operations JOIN holders USING (card_num) JOIN current_terminals USING (terminal_id)
)
SELECT a.transaction_id, b.transaction_id AS later_transaction_id, a.client_id, a.transaction_date AS event_dt,
       a.terminal_city AS source_city, b.terminal_city AS destination_city
FROM placed a JOIN placed b
  ON a.client_id = b.client_id AND a.terminal_city <> b.terminal_city
 AND b.transaction_date > a.transaction_date AND b.transaction_date <= a.transaction_date + INTERVAL 1 HOUR
