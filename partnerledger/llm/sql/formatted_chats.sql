WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
),
marked AS (
    SELECT conv_id, turn, role, sha256(length(role) || ':' || role || ':' || text) AS digest,
           '<|im_start|>' || regexp_replace(role, '<(\|im_(start|end)\|>)', '<' || chr(8203) || '\1', 'g') || chr(10) AS head,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '<' || chr(8203) || '\1', 'g') || '<|im_end|>' AS body
    FROM turns
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, digest) - 1 AS place FROM marked),
spelled AS (SELECT conv_id, count(*) AS turn_count, string_agg(digest, '' ORDER BY place) AS history FROM numbered GROUP BY 1),
maximal AS (
    SELECT min(conv_id) AS conv_id, turn_count, count(*) AS copies
    FROM spelled s
    WHERE NOT EXISTS (FROM spelled longer WHERE longer.turn_count > s.turn_count AND starts_with(longer.history, s.history))
    GROUP BY history, turn_count
),
placed AS (
    SELECT *, place // 1000 AS part,
           (sum(length(head || body) + 1) OVER (PARTITION BY conv_id ORDER BY place) - 1)::BIGINT AS stop
    FROM numbered JOIN maximal USING (conv_id)
)
SELECT conv_id, turn_count, copies, part, (turn_count - 1) // 1000 + 1 AS part_count,
       min(stop - length(head || body)) AS "offset", string_agg(head || body || chr(10), '' ORDER BY place) AS text,
       coalesce(list({'start': stop - length(body), 'end': stop} ORDER BY place) FILTER (role = 'assistant'), []) AS loss_spans
FROM placed GROUP BY ALL
