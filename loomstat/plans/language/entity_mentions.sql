WITH sentences AS (
    SELECT sentence_id, regexp_extract_all(lower(coalesce(sentence, '')), '[\p{L}\p{N}]+') AS tokens
    FROM voted_sentences
), placed AS (
    SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM sentences
)
SELECT sentence_id, place AS start_token, word AS entity, entity_type
FROM placed JOIN lexicon ON token = split_part(word, ' ', 1) AND entity_type IS NOT NULL
WHERE starts_with(array_to_string(tokens[place:], ' ') || ' ', word || ' ')
