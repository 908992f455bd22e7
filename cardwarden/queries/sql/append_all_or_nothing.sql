SELECT object_key,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid) - count(DISTINCT transaction_id) FILTER (is_valid) AS repeated_rows,
       invalid_rows + repeated_rows = 0 AS accepted,
       IF(accepted, count(is_valid), 0) AS rows_stored,
       IF(accepted, coalesce(sum(amount), 0), 0)::DECIMAL(22, 2) AS amount_stored
FROM transaction_files LEFT JOIN file_lines USING (object_key)
GROUP BY object_key
