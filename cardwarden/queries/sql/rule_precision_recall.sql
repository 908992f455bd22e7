WITH judged AS (
    SELECT rule_name, is_fraud, rule_names IS NOT NULL AND (rule_name = 'any' OR rule_name IN rule_names) AS is_hit
    FROM unnest(['fraud_passport', 'fraud_contract', 'fraud_different_cities', 'fraud_amount_guessing', 'any'])
         AS names(rule_name)
    LEFT JOIN operations ON true
    LEFT JOIN flagged_once USING (transaction_id)
    LEFT JOIN verdicts USING (transaction_id)
)
SELECT rule_name, count(*) FILTER (is_hit) AS flagged, count(*) FILTER (is_hit AND is_fraud) AS flagged_fraud,
       count(*) FILTER (is_hit AND NOT is_fraud) AS flagged_honest,
       count(*) FILTER (NOT is_hit AND is_fraud) AS missed_fraud,
       flagged_fraud / nullif(flagged_fraud + flagged_honest, 0) AS rule_precision,
       flagged_fraud / nullif(flagged_fraud + missed_fraud, 0) AS rule_recall
FROM judged GROUP BY rule_name
