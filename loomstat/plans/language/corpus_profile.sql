WITH lengths AS (
    SELECT coalesce(len(regexp_extract_all(sentence, '[\p{L}\p{N}]+')), 0) AS n,
           unnest(['age', 'gender', 'accents', 'all']) AS attribute,
           coalesce(unnest([age, gender, accents, 'all']), 'unknown') AS value
    FROM voted_sentences
)
SELECT attribute, value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM voted_sentences) AS share, avg(n) AS mean,
       stddev_samp(n) AS std, min(n) AS min_tokens, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
       quantile_cont(n, 0.75) AS q3, max(n) AS max_tokens
FROM lengths
GROUP BY attribute, value
