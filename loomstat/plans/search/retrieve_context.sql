WITH passages AS (
    SELECT doc_id, number, substr(text, 500 * number + 1, 500) AS passage
    FROM (SELECT doc_id, text, unnest(range((length(text) + 499) // 500)) AS number FROM documents)
), counts AS (
    SELECT doc_id, number, term, count(*) AS n
    FROM (SELECT doc_id, number, unnest(regexp_extract_all(lower(passage), '[\p{L}\p{N}_]{2,}')) AS term FROM passages)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM passages)) / (1 + count(*))) + 1 AS idf FROM counts GROUP BY term
), offered AS (
    SELECT doc_id, number, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY doc_id, number)) AS weight
    FROM counts JOIN vocabulary USING (term)
), asked AS (
    SELECT item_id, term, sum(idf) / sqrt(sum(pow(sum(idf), 2)) OVER (PARTITION BY item_id)) AS weight
    FROM (SELECT item_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM benchmark)
    JOIN vocabulary USING (term)
    GROUP BY item_id, term
), hits AS (
    SELECT item_id, doc_id, number, sum(asked.weight * offered.weight) AS score,
           row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id, number) AS rank
    FROM asked JOIN offered USING (term)
    GROUP BY item_id, doc_id, number
    QUALIFY rank <= 5
)
SELECT item_id, coalesce(list(doc_id || ':' || number ORDER BY rank) FILTER (rank IS NOT NULL), []) AS sources,
       coalesce(string_agg(passage, E'\n\n' ORDER BY rank), '') AS context, arg_min(score, rank) AS best_score
FROM benchmark LEFT JOIN hits USING (item_id) LEFT JOIN passages USING (doc_id, number)
GROUP BY item_id
