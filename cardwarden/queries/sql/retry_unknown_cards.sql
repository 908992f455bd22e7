SELECT transaction_id, card_num, batch_date AS parked_on, released_on, (released_on - batch_date)::INT AS days_waited
FROM operations
LEFT JOIN (SELECT card_num, min(batch_date) AS released_on FROM valid_cards GROUP BY ALL) USING (card_num)
WHERE released_on IS NULL OR released_on > batch_date
