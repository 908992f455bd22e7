SELECT event_type, transaction_day, transaction_id, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM flagged
WINDOW stratum AS (PARTITION BY event_type, transaction_day)
QUALIFY row_number() OVER (stratum ORDER BY sha256(transaction_id::VARCHAR)) <= 20
