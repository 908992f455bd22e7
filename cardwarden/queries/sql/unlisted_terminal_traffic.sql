SELECT terminal_id, transaction_day, count(*) AS operation_count,
       sum(IF(is_success, amount, 0))::DECIMAL(22, 2) AS amount_moved
FROM operations o
WHERE transaction_day IN (SELECT batch_date FROM terminal_snapshots)
  AND NOT EXISTS (FROM terminal_snapshots t WHERE t.terminal_id = o.terminal_id AND t.batch_date = o.transaction_day)
GROUP BY ALL
