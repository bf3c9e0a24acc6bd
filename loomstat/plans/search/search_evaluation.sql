WITH latest AS (
    FROM product_listings QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY crawl DESC) = 1
), means AS (
    SELECT text, list(mean ORDER BY dimension) AS vector
    FROM (
        SELECT text, dimension, avg(vector[dimension]::DOUBLE) AS mean
        FROM (SELECT text, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word
              FROM (SELECT product_name AS text FROM latest UNION SELECT sub_category FROM latest))
        JOIN lexicon USING (word), range(1, 101) dimensions(dimension)
        WHERE len(vector) = 100 AND list_count(vector) = 100 AND isfinite(list_sum(vector))
        GROUP BY ALL
    )
    GROUP BY text
), distances AS (
    SELECT q.text AS query, listing_id, product_name, sub_category, list_distance(q.vector, d.vector) AS distance
    FROM means q, latest JOIN means d ON d.text = product_name
    WHERE q.text IN (SELECT sub_category FROM latest)
), results AS (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(distance, 9), listing_id) AS rank FROM distances
)
SELECT query, n_relevant, count(*) FILTER (sub_category = query) AS n_hits, n_hits / count(*) AS precision,
       n_hits / n_relevant AS recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       coalesce(sum(1 / log2(rank + 1)) FILTER (sub_category = query), 0)
           / list_sum([1 / log2(i + 2) FOR i IN range(least(10, n_relevant))]) AS ndcg
FROM results JOIN (SELECT sub_category AS query, count(*) AS n_relevant FROM latest GROUP BY ALL) USING (query)
WHERE rank <= 10
GROUP BY query, n_relevant
