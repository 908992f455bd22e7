WITH RECURSIVE reached(client_id, distance, source_client_id) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, 0, client_id FROM kept_clients SEMI JOIN listed USING (passport_num)
    UNION ALL
    SELECT neighbour, min(distance) + 1, min(source_client_id)
    FROM reached JOIN client_ties USING (client_id)
    WHERE neighbour NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
