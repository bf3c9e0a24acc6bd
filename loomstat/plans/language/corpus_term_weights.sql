WITH texts AS (
    SELECT sentence_id, sentence AS text FROM voted_sentences
), counts AS (
    SELECT sentence_id, term, count(*) AS n
    FROM (SELECT sentence_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM texts)
    WHERE term NOT IN (SELECT word FROM lexicon WHERE is_stopword)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, sum(n) AS occurrences, count(*) AS n_documents,
           ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term
    ORDER BY occurrences DESC, term
    LIMIT 1000
), weights AS (
    SELECT sentence_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY sentence_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)
SELECT vocabulary.*, sum(weight) AS total_weight FROM vocabulary JOIN weights USING (term) GROUP BY ALL
