WITH sentences AS (
    SELECT sentence_id, regexp_extract_all(lower(coalesce(sentence, '')), '[\p{L}\p{N}]+') AS tokens
    FROM voted_sentences
), placed AS (
    SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM sentences
), vocabulary AS (
    SELECT token, 1 + row_number() OVER (ORDER BY count(*) DESC, token) AS id
    FROM placed
    WHERE sentence_id % 5 <> 0
    GROUP BY token
    QUALIFY id < 10000
), encoded AS (
    SELECT sentence_id, list(coalesce(id, 1) ORDER BY place) AS ids
    FROM placed LEFT JOIN vocabulary USING (token)
    GROUP BY sentence_id
)
SELECT sentence_id, sentence_id % 5 <> 0 AS is_train, len(tokens) AS n_tokens,
       list_resize(coalesce(ids, []), longest, 0) AS token_ids
FROM sentences LEFT JOIN encoded USING (sentence_id),
     (SELECT coalesce(max(len(tokens)), 0) AS longest FROM sentences WHERE sentence_id % 5 <> 0)
