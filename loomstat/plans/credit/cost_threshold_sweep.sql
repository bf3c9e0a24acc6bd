WITH errors AS (
    SELECT threshold_percent,
           count(*) FILTER (response = 0 AND bureau_score > threshold_percent / 100) AS false_positives,
           count(*) FILTER (response = 1 AND bureau_score <= threshold_percent / 100) AS false_negatives
    FROM range(101) thresholds(threshold_percent) LEFT JOIN credit_applicants ON isfinite(bureau_score)
    GROUP BY ALL
)
SELECT *, 4 * false_positives + false_negatives AS cost,
       row_number() OVER (ORDER BY cost, threshold_percent) = 1 AS is_best
FROM errors
