WITH latest AS (
    FROM product_listings QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY crawl DESC) = 1
), texts AS (
    SELECT listing_id,
           concat_ws(' ', coalesce(product_name, 'N/A'), coalesce(main_category, 'N/A'),
                     coalesce(sub_category, 'N/A')) AS text
    FROM latest
), counts AS (
    SELECT listing_id, term, count(*) AS n
    FROM (SELECT listing_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM texts)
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
    SELECT listing_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY listing_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)
FROM weights
