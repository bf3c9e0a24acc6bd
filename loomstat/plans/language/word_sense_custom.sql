WITH pairs AS (
    SELECT sentence_id, coalesce(sentence, '') AS sentence, unnest(senses) AS sense,
           generate_subscripts(senses, 1) AS sense_no
    FROM voted_sentences JOIN lexicon ON word = split_part(lower(lemma_pos), '.', 1)
), words AS (
    SELECT sentence_id, sense_no, regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+') AS a,
           regexp_extract_all(lower(concat(sense.definition)), '[\p{L}\p{N}]+') AS b
    FROM pairs
), scores AS (
    SELECT *, len(list_intersect(a, b)) / greatest(list_unique(a || b), 1) AS score FROM words
)
SELECT sentence_id, row_number() OVER (PARTITION BY sentence_id ORDER BY score DESC, sense_no) AS rank, sense_no, score
FROM scores
QUALIFY rank <= 3
