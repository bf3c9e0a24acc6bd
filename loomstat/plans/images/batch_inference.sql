WITH checked AS (
    SELECT image_id,
           CASE WHEN pixels IS NULL THEN 'missing'
                WHEN len(pixels) <> 784 OR list_count(pixels) <> 784 THEN 'bad_shape' END AS error,
           CASE WHEN error IS NULL
                THEN [list_avg([(x / 255 - 0.5) / 0.5 FOR x IN pixels[k:784:10]]) FOR k IN range(1, 11)] END AS logits
    FROM glyph_images
)
SELECT image_id, list_position([x >= list_max(logits) - 1e-9 FOR x IN logits], true) - 1 AS predicted,
       [exp(x) / list_sum([exp(y) FOR y IN logits]) FOR x IN logits] AS probabilities, error
FROM checked
