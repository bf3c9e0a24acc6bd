WITH placed AS (
    SELECT doc_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS tokens FROM documents)
), vocabulary AS (
    SELECT token, 3 + row_number() OVER (ORDER BY count(*) DESC, token) AS id FROM placed GROUP BY token
), encoded AS (
    SELECT doc_id, list(id ORDER BY place) AS ids FROM placed JOIN vocabulary USING (token) GROUP BY doc_id
)
SELECT doc_id, [2] || coalesce(ids, []) AS input_ids, coalesce(ids, []) || [3] AS target_ids
FROM documents LEFT JOIN encoded USING (doc_id)
