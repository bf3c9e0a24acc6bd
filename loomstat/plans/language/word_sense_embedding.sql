WITH pairs AS (
    SELECT sentence_id, coalesce(sentence, '') AS sentence, unnest(senses) AS sense,
           generate_subscripts(senses, 1) AS sense_no
    FROM voted_sentences JOIN lexicon ON word = split_part(lower(lemma_pos), '.', 1)
), means AS (
    SELECT text, list(mean ORDER BY dimension) AS vector
    FROM (
        SELECT text, dimension, avg(vector[dimension]::DOUBLE) AS mean
        FROM (SELECT text, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word
              FROM (SELECT sentence AS text FROM pairs UNION SELECT sense.definition FROM pairs))
        JOIN lexicon USING (word), range(1, 101) dimensions(dimension)
        WHERE len(vector) = 100 AND list_count(vector) = 100 AND isfinite(list_sum(vector))
        GROUP BY ALL
    )
    GROUP BY text
), similarities AS (
    SELECT sentence_id, sense_no, coalesce(list_dot_product(a.vector, b.vector)
           / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 0)
           AS similarity
    FROM pairs LEFT JOIN means a ON a.text = sentence LEFT JOIN means b ON b.text = sense.definition
)
SELECT sentence_id, row_number() OVER (PARTITION BY sentence_id ORDER BY round(similarity, 9) DESC, sense_no) AS rank,
       sense_no, similarity
FROM similarities
QUALIFY rank <= 3
