WITH RECURSIVE reached AS (
    SELECT DISTINCT client_id, client_id AS origin FROM kept_clients
    UNION
    SELECT neighbour, origin FROM reached JOIN client_ties USING (client_id) WHERE origin < neighbour
)
SELECT client_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY client_id
