WITH victims AS (
    SELECT card_num, min(transaction_date) AS fraud_dt
    FROM operations JOIN verdicts USING (transaction_id) WHERE is_fraud GROUP BY ALL
), terminals AS (
    SELECT terminal_id, count(DISTINCT card_num) AS card_count,
           count(DISTINCT card_num)
               FILTER (transaction_date < fraud_dt AND transaction_date >= fraud_dt - INTERVAL 168 HOUR)
               AS exposed_victims
    FROM operations LEFT JOIN victims USING (card_num) GROUP BY ALL
)
SELECT terminal_id, exposed_victims, card_count,
       (exposed_victims / card_count) / (sum(exposed_victims) OVER () / sum(card_count) OVER ()) AS lift
FROM terminals
QUALIFY exposed_victims >= 3
    AND 2 * exposed_victims * sum(card_count) OVER () >= 3 * card_count * sum(exposed_victims) OVER ()
