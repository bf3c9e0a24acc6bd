WITH images AS (
    SELECT image_id, is_test, class_label, [if(isfinite(x), x::DOUBLE, 0) FOR x IN features] AS v
    FROM glyph_images
    WHERE class_label IS NOT NULL AND len(features) = 32
), weights AS (
    SELECT class_label AS class, i, avg(v[i]) AS w FROM images, range(1, 33) places(i) WHERE NOT is_test GROUP BY ALL
), logits AS (
    SELECT image_id, class, sum(w * v[i] - w * w / 2) AS logit,
           exp(logit - max(logit) OVER (PARTITION BY image_id)) AS power
    FROM images, weights
    WHERE is_test
    GROUP BY image_id, class
), chances AS (
    SELECT image_id, class AS class_label, power / sum(power) OVER (PARTITION BY image_id) AS p FROM logits
)
SELECT *, cross_entropy + l1_penalty + l2_penalty AS loss
FROM (SELECT count(*) AS n_test, avg(-ln(coalesce(p, 0) + 1e-15)) AS cross_entropy
      FROM images LEFT JOIN chances USING (image_id, class_label) WHERE is_test),
     (SELECT 0.01 * coalesce(sum(abs(w)), 0) AS l1_penalty, 0.01 * coalesce(sum(w * w), 0) AS l2_penalty FROM weights)
