-- levenshtein counts bytes, so each pair's letters are first mapped to one-byte ones.
WITH people AS (
    SELECT client_id, date_of_birth, lower(fio) AS name, blacklist_date
    FROM current_clients LEFT JOIN listed USING (passport_num)
    WHERE last_name IS NOT NULL AND first_name IS NOT NULL
), pairs AS (
    SELECT a.client_id AS listed_client_id, b.client_id AS other_client_id, date_of_birth, a.name, b.name AS other_name,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS one_byte
    FROM people a JOIN people b USING (date_of_birth)
    WHERE a.blacklist_date IS NOT NULL AND b.blacklist_date IS NULL
)
SELECT listed_client_id, other_client_id, date_of_birth,
       levenshtein(translate(name, letters, one_byte), translate(other_name, letters, one_byte))::INT AS name_distance
FROM pairs WHERE name_distance <= 2
