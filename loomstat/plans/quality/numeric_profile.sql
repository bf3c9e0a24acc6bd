WITH cells AS (
    SELECT column_name, value
    FROM (UNPIVOT housing_blocks ON COLUMNS(* EXCLUDE (block_id, area_type)) INTO NAME column_name VALUE value)
    WHERE isfinite(value)
), summary AS (
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS max_value,
           CASE WHEN min(value) < max(value) THEN skewness(value) END AS skew,
           CASE WHEN min(value) < max(value) THEN kurtosis(value) END AS kurtosis
    FROM (DESCRIBE housing_blocks) LEFT JOIN cells USING (column_name)
    WHERE column_type = 'DOUBLE'
    GROUP BY column_name
)
SELECT s.*, (
    SELECT count(*) FROM cells c
    WHERE c.column_name = s.column_name AND value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
) AS n_outliers
FROM summary s
