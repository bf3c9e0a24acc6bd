WITH ordered AS (
    SELECT regexp_extract_all(sentence, '[\p{L}\p{N}]+') AS tokens,
           row_number() OVER (ORDER BY sentence_id) AS place, count(*) OVER () AS n
    FROM voted_sentences
    WHERE len(tokens) > 0
), sentences AS (
    SELECT tokens,
           CASE WHEN place <= 7 * n // 10 THEN 'train' WHEN place <= 8 * n // 10 THEN 'validation'
           ELSE 'test' END AS split
    FROM ordered
), grams AS (
    SELECT split, 1 AS gram_size, '' AS context, unnest(tokens) AS token FROM sentences
    UNION ALL
    SELECT split, 2, unnest(tokens[:len(tokens) - 1]), unnest(tokens[2:]) FROM sentences
), counted AS (
    SELECT split, gram_size,
           if(split = 'test', count(*) FILTER (split <> 'test') OVER gram,
           count(*) FILTER (split = 'train') OVER gram) AS n,
           if(split = 'test', count(*) FILTER (split <> 'test') OVER lead, count(*) FILTER (split = 'train') OVER lead)
               AS total,
           (SELECT nullif(count(DISTINCT token), 0) FROM grams WHERE split = 'train') AS n_tokens
    FROM grams
    WINDOW gram AS (PARTITION BY gram_size, context, token), lead AS (PARTITION BY gram_size, context)
), scored AS (
    SELECT *, -ln((n + lambda_tenths / 10) / (total + lambda_tenths / 10 * n_tokens)) AS surprise
    FROM (SELECT gram_size, unnest(range(1, 21)) AS lambda_tenths FROM range(1, 3) sizes(gram_size))
    LEFT JOIN (FROM counted WHERE split <> 'train') USING (gram_size)
), trials AS (
    SELECT gram_size, lambda_tenths, exp(avg(surprise) FILTER (split = 'validation')) AS validation_perplexity,
           exp(avg(surprise) FILTER (split = 'test')) AS on_test
    FROM scored
    GROUP BY ALL
)
SELECT * EXCLUDE (on_test),
       row_number() OVER (PARTITION BY gram_size ORDER BY validation_perplexity, lambda_tenths) = 1
           AND validation_perplexity IS NOT NULL AS is_best,
       CASE WHEN is_best THEN on_test END AS test_perplexity
FROM trials
