WITH subjects AS (
    SELECT min(created_at) AS started, min(created_at) FILTER (is_favorite) AS favoured, max(created_at) AS last_seen
    FROM interactions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), durations AS (
    SELECT date_diff('microsecond', started, coalesce(favoured, last_seen)) // 86400000000 AS duration_days,
           sum(count(*)) OVER (ORDER BY duration_days DESC) AS n_at_risk, count(favoured) AS n_events,
           count(*) - count(favoured) AS n_censored
    FROM subjects
    GROUP BY duration_days
), curve AS (
    SELECT *, product(1 - n_events / n_at_risk) OVER (ORDER BY duration_days) AS survival FROM durations
)
SELECT *, duration_days IS NOT DISTINCT FROM (SELECT min(duration_days) FROM curve WHERE round(survival, 9) <= 0.5)
           AS is_median
FROM curve
