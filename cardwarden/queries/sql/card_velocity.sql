SELECT transaction_id, card_num,
       count(*) OVER (w RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS count_1h,
       count(*) FILTER (NOT is_success)
           OVER (w RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS failures_20m,
       coalesce(sum(amount) FILTER (is_success)
           OVER (w RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING), 0)::DECIMAL(22,
           2) AS spent_24h,
       date_diff('second',
                 max(transaction_date) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
                 transaction_date) AS seconds_since_previous
FROM operations
WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date)
