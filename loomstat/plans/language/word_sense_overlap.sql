WITH pairs AS (
    SELECT sentence_id, coalesce(sentence, '') AS sentence, unnest(senses) AS sense,
           generate_subscripts(senses, 1) AS sense_no
    FROM voted_sentences JOIN lexicon ON word = split_part(lower(lemma_pos), '.', 1)
), glosses AS (
    SELECT sentence_id, sentence, sense_no, unnest(['linear', 'squared']) AS method,
           unnest([concat(sense.definition),
           concat(sense.definition, ' ', array_to_string(sense.examples, ' '))]) AS gloss
    FROM pairs
), tokens AS (
    SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT text, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words
          FROM (SELECT sentence AS text FROM glosses UNION SELECT gloss FROM glosses))
), lemmas AS (
    SELECT text, list(coalesce(lemma, word) ORDER BY place) AS words
    FROM tokens LEFT JOIN lexicon USING (word)
    GROUP BY text
), parts AS (
    -- The length of every shared stretch of words, once for each pair of places where it starts.
    SELECT sentence_id, method, sense_no, flatten([
        flatten([[n FOR n IN range(1, least(len(a.words) - i, len(b.words) - j) + 2)
                  IF a.words[i:i + n - 1] = b.words[j:j + n - 1]]
                 FOR j IN range(1, len(b.words) + 1) IF a.words[i] = b.words[j]])
        FOR i IN range(1, len(a.words) + 1)
    ]) AS lengths
    FROM glosses LEFT JOIN lemmas a ON a.text = sentence LEFT JOIN lemmas b ON b.text = gloss
), scores AS (
    SELECT *, coalesce(list_sum([if(method = 'linear', n, n * n) FOR n IN lengths]), 0) AS score FROM parts
)
SELECT sentence_id, method,
       row_number() OVER (PARTITION BY sentence_id, method ORDER BY score DESC, sense_no) AS rank, sense_no, score,
       coalesce(score / nullif(sum(score) OVER (PARTITION BY sentence_id, method), 0), 0) AS share
FROM scores
QUALIFY rank <= 3
