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
), placed AS (
    SELECT split, gram_size, if(gram_size = 3, ['<s>', '<s>'] || tokens || ['</s>'], tokens) AS t,
           unnest(range(gram_size, len(t) + 1)) AS i
    FROM sentences, range(1, 4) sizes(gram_size)
), grams AS (
    SELECT split, gram_size, t[i - gram_size + 1:i - 1] AS context, t[i] AS token FROM placed
), model AS (
    SELECT gram_size, context, token, count(*) / sum(count(*)) OVER (PARTITION BY gram_size, context) AS p
    FROM grams
    WHERE split = 'train'
    GROUP BY gram_size, context, token
)
SELECT gram_size, split, count(token) AS n_grams, count(token) - count(p) AS n_unseen,
       exp(-avg(ln(coalesce(p, 1e-6))) FILTER (token IS NOT NULL)) AS perplexity
FROM (SELECT gram_size, unnest(['train', 'validation', 'test']) AS split FROM range(1, 4) sizes(gram_size))
LEFT JOIN grams USING (gram_size, split) LEFT JOIN model USING (gram_size, context, token)
GROUP BY gram_size, split
