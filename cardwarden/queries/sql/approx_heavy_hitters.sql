WITH failures AS (SELECT * FROM valid_lines WHERE NOT is_success)
SELECT key_type, key_value, count(*) AS failure_count
FROM (SELECT unnest(['card', 'terminal']) AS key_type, unnest([card_num, terminal_id]) AS key_value FROM failures)
GROUP BY ALL HAVING 500 * count(*) > (SELECT count(*) FROM failures)
