WITH matches AS (
    SELECT sentence_id, polarity
    FROM (SELECT sentence_id, unnest(regexp_extract_all(lower(coalesce(sentence, '')), '[\p{L}\p{N}]+')) AS word
          FROM voted_sentences)
    JOIN lexicon USING (word)
    WHERE polarity BETWEEN -1 AND 1
), scores AS (
    SELECT sentence_id, count(polarity) AS n_matched, coalesce(avg(polarity), 0) AS polarity
    FROM voted_sentences LEFT JOIN matches USING (sentence_id)
    GROUP BY sentence_id
)
SELECT *, avg(polarity) OVER () AS corpus_mean FROM scores
