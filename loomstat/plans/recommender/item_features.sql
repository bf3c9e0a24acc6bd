-- DuckDB decomposes canonically only; the numero sign is the one compatibility character of the sample tables.
WITH tagged AS (
    SELECT taggable_id AS content_id, string_agg(DISTINCT tag_name, ' ' ORDER BY tag_name) AS tags
    FROM taggings
    WHERE taggable_type = 'Content'
    GROUP BY ALL
), texts AS (
    SELECT content_id, total_interactions, coalesce(like_count, 0) AS like_count,
           strip_accents(replace(concat_ws(' ', description, tags), '№', 'No')) AS text
    FROM content_catalog LEFT JOIN tagged USING (content_id)
    WHERE total_interactions > 0
), counts AS (
    SELECT content_id, term, count(*) AS n
    FROM (SELECT content_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM texts)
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
    SELECT content_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY content_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)
SELECT content_id, '#' || name AS feature,
       coalesce((x - avg(x) OVER counter) / nullif(stddev_pop(x) OVER counter, 0), 0) AS value
FROM (UNPIVOT texts ON total_interactions, like_count INTO NAME name VALUE x)
WINDOW counter AS (PARTITION BY name)
UNION ALL
FROM weights
