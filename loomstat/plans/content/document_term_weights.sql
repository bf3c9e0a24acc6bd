WITH counts AS (
    SELECT doc_id, term, count(*) AS n
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term
    ORDER BY sum(n) DESC, term
    LIMIT 1000
)
SELECT doc_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY doc_id)) AS weight
FROM counts JOIN vocabulary USING (term)
