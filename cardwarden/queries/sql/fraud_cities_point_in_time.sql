SELECT a.transaction_id, b.transaction_id AS later_transaction_id, a.client_id,
       a.terminal_city AS source_city, b.terminal_city AS destination_city,
       date_diff('second', a.transaction_date, b.transaction_date) AS seconds_apart
FROM visits_on_the_day a JOIN visits_on_the_day b
  ON a.client_id = b.client_id AND a.terminal_city <> b.terminal_city
 AND b.transaction_date > a.transaction_date AND b.transaction_date <= a.transaction_date + INTERVAL 1 HOUR
WHERE a.has_holder AND b.has_holder
