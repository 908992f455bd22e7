WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), chats AS (
    SELECT conv_id, list([role, text] ORDER BY turn) AS turns FROM turns GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS copies
    FROM chats AS chat
    WHERE NOT EXISTS (
        FROM chats AS longer
        WHERE longer.turns[1] = chat.turns[1] AND len(longer.turns) > len(chat.turns)
          AND longer.turns[:len(chat.turns)] = chat.turns)
    GROUP BY turns
), rendered AS (
    SELECT conv_id, copies, turn, role,
           CAST((row_number() OVER (PARTITION BY conv_id ORDER BY turn) - 1) // 512 AS int) AS part,
           '<|im_start|>' || regexp_replace(role, '<(\|im_(start|end)\|>)', '< \1', 'g') || chr(10) AS head,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM turns JOIN maximal USING (conv_id)
), placed AS (
    SELECT *, sum(length(head || body) + 1) OVER (PARTITION BY conv_id, part ORDER BY turn) - 1 AS body_end FROM rendered
)
SELECT conv_id, part, CAST(count(*) AS int) AS n_turns, copies,
       string_agg(head || body || chr(10), '' ORDER BY turn) AS text,
       coalesce(string_agg((body_end - length(body)) || ':' || body_end, ',' ORDER BY turn)
                FILTER (role = 'assistant'), '') AS trained_spans
FROM placed
GROUP BY conv_id, part, copies
