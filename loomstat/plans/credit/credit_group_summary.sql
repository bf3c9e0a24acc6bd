WITH cells AS (
    SELECT cohort, response, variable, value
    FROM (UNPIVOT credit_applicants ON age, amount, duration INTO NAME variable VALUE value),
         (VALUES ('all'), ('owners')) cohorts(cohort)
    WHERE response IS NOT NULL AND (cohort = 'all' OR own_res = 1)
), summary AS (
    SELECT cohort, response, variable, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY ALL
), judged AS (
    SELECT summary.*, value, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM summary JOIN cells USING (cohort, response, variable)
)
SELECT * EXCLUDE (value, is_inside), min(value) FILTER (is_inside) AS whisker_low,
       max(value) FILTER (is_inside) AS whisker_high, count(*) FILTER (NOT is_inside) AS n_outliers
FROM judged
GROUP BY ALL
