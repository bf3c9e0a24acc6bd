SELECT token, count(*) AS n, count(*) / sum(count(*)) OVER () AS probability
FROM (SELECT unnest(regexp_extract_all(sentence, '[\p{L}\p{N}]+')) AS token FROM voted_sentences)
GROUP BY token
