WITH texts AS (
    SELECT array_to_string(regexp_extract_all(lower(sentence), '\p{L}+'), ' ') AS text FROM voted_sentences
), padded AS (
    SELECT ['<s>', '<s>'] || regexp_extract_all(text, '.') || ['</s>'] AS t, unnest(range(1, length(text) + 2)) AS i
    FROM texts
    WHERE text <> ''
), counts AS (
    SELECT t[i] || ' ' || t[i + 1] AS context, t[i + 2] AS token, count(*) AS n FROM padded GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY context) AS probability FROM counts
