WITH sentences AS (
    SELECT regexp_extract_all(lower(sentence), '\p{L}+') AS tokens FROM voted_sentences WHERE len(tokens) > 0
), grams AS (
    SELECT unnest([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS gram
    FROM (SELECT '^^' || array_to_string(tokens, ' ') || '$' AS text FROM sentences)
), model AS (
    SELECT gram, count(*) / sum(count(*)) OVER (PARTITION BY gram[:2]) AS p FROM grams GROUP BY gram
), unknown AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(tokens) AS word FROM sentences) ANTI JOIN lexicon USING (word)
    GROUP BY word
), cuts AS (
    SELECT word, left(word, i) AS head, substr(word, i + 1) AS tail, chr(code::INT) AS letter
    FROM (SELECT word, unnest(range(length(word) + 1)) AS i FROM unknown), range(97, 123) letters(code)
), edits AS (
    SELECT word, unnest([head || tail[2:], head || tail[2] || tail[1] || tail[3:], head || letter || tail[2:],
                         head || letter || tail]) AS candidate
    FROM cuts
), spelled AS (
    SELECT word, candidate,
           unnest([('^^' || candidate || '$')[i:i + 2] FOR i IN range(1, length(candidate) + 2)]) AS gram
    FROM (SELECT DISTINCT * FROM edits WHERE candidate IN (SELECT word FROM lexicon))
), scored AS (
    SELECT word, candidate, sum(ln(coalesce(p, 1e-6))) AS score, max(score) OVER (PARTITION BY word) AS best
    FROM spelled LEFT JOIN model USING (gram)
    GROUP BY word, candidate
)
SELECT word, occurrences, count(candidate) AS n_candidates,
       coalesce(min(candidate) FILTER (score >= best - 1e-9), word) AS correction
FROM unknown LEFT JOIN scored USING (word)
GROUP BY word, occurrences
