WITH grams AS (
    SELECT sentence_id, sentence_id % 5 <> 0 AS is_train, unnest(['<s>'] || tokens) AS context,
           unnest(tokens || ['</s>']) AS token
    FROM (SELECT sentence_id, regexp_extract_all(lower(coalesce(sentence, '')), '[\p{L}\p{N}]+') AS tokens
          FROM voted_sentences)
    WHERE len(tokens) > 0
), model AS (
    SELECT context, token, count(*) / sum(count(*)) OVER (PARTITION BY context) AS p
    FROM grams
    WHERE is_train
    GROUP BY context, token
)
SELECT sentence_id, is_train, count(*) AS n_grams, count(*) - count(p) AS n_unseen,
       sum(ln(coalesce(p, 1e-6))) AS log_probability, exp(-log_probability / n_grams) AS perplexity
FROM grams LEFT JOIN model USING (context, token)
GROUP BY sentence_id, is_train
