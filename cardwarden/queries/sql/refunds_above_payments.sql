SELECT card_num, terminal_id, count(*) FILTER (oper_type = 'REFUND') AS refund_count,
       sum(IF(oper_type = 'REFUND', amount, 0))::DECIMAL(22, 2) AS amount_refunded,
       sum(IF(oper_type = 'PAYMENT', amount, 0))::DECIMAL(22, 2) AS amount_paid,
       IF(bool_or(oper_type = 'PAYMENT'), 'above_payments', 'no_payment_seen') AS finding
FROM operations
WHERE is_success
GROUP BY ALL HAVING refund_count > 0 AND amount_refunded > amount_paid
