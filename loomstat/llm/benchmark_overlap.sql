WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, words[place:place + 9] AS stretch
    FROM (SELECT id, words, generate_subscripts(words, 1) AS place FROM split WHERE is_item)
    WHERE place = 1 OR place + 9 <= len(words)
), ahead AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS coming
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE NOT is_item)
), stretches AS (
    SELECT id, place, coming[1:width] AS stretch FROM ahead, (SELECT DISTINCT len(stretch) AS width FROM windows)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(stretch))) AS hit
    FROM stretches JOIN windows USING (stretch)
), totals AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
