WITH sentences AS (
    SELECT sentence_id, regexp_extract_all(lower(coalesce(sentence, '')), '[\p{L}\p{N}]+') AS tokens
    FROM voted_sentences
), placed AS (
    SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM sentences
), translated AS (
    SELECT sentence_id, list(if(lemma IS NULL, token, concat_ws('.', lemma, pos)) ORDER BY place) AS lemmas
    FROM placed LEFT JOIN lexicon ON word = token
    GROUP BY sentence_id
)
SELECT sentence_id, coalesce(lemmas, []) AS lemmas FROM sentences LEFT JOIN translated USING (sentence_id)
