WITH fitted AS (
    SELECT quantile_cont(amount, 0.75) AS q3, avg(amount) AS mean, nullif(stddev_samp(amount), 0) AS sd,
           list_sort(list_distinct(list(purpose))) AS purposes,
           list_sort(list_distinct(list(employment))) AS employments
    FROM credit_applicants
)
SELECT obs_id, (amount > q3)::INT AS high_credit, age::BIGINT * amount AS age_amount,
       amount::BIGINT * amount AS amount_squared, (amount - mean) / sd AS amount_z,
       list_position(purposes, purpose) - 1 AS purpose_code,
       [(level IS NOT DISTINCT FROM employment)::INT FOR level IN employments] AS employment_flags
FROM credit_applicants, fitted
