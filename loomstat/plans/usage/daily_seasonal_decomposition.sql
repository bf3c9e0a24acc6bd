WITH calendar AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM interactions
), daily AS (
    SELECT day, count(latency_s) AS n_values, avg(latency_s) AS mean_value
    FROM calendar LEFT JOIN interactions ON created_at::DATE = day AND isfinite(latency_s)
    GROUP BY day
), trends AS (
    SELECT *, CASE WHEN count(mean_value) OVER week = 7 THEN avg(mean_value) OVER week END AS trend
    FROM daily
    WINDOW week AS (ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), effects AS (
    SELECT isodow(day) AS weekday, avg(mean_value - trend) AS effect FROM trends GROUP BY ALL
), pattern AS (
    SELECT weekday, CASE WHEN count(effect) OVER () = 7 THEN effect - avg(effect) OVER () END AS seasonal FROM effects
)
SELECT trends.*, seasonal, mean_value - trend - seasonal AS residual FROM trends JOIN pattern ON weekday = isodow(day)
