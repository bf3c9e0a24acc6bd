WITH padded AS (
    SELECT ['<s>', '<s>'] || tokens || ['</s>'] AS t, unnest(range(1, len(tokens) + 2)) AS i
    FROM (SELECT regexp_extract_all(sentence, '[\p{L}\p{N}]+') AS tokens FROM voted_sentences)
    WHERE len(tokens) > 0
), counts AS (
    SELECT t[i] AS first, t[i + 1] AS second, t[i + 2] AS token, count(*) AS n FROM padded GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY first, second) AS probability FROM counts
