SELECT transaction_day, delay_days, count(*) AS operation_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       share_arrived
FROM (SELECT *, (batch_date - transaction_day)::INT AS delay_days,
             cume_dist() OVER (PARTITION BY transaction_day ORDER BY batch_date) AS share_arrived
      FROM operations)
GROUP BY ALL
