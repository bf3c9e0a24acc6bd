WITH recent AS (
    SELECT user_id, content_id, category,
           sum(pow(0.5, date_diff('microsecond', created_at, TIMESTAMP '2024-04-01') / 86400e6 / 7)) AS recency_score
    FROM interactions JOIN content_catalog USING (content_id)
    WHERE user_id IS NOT NULL AND created_at < TIMESTAMP '2024-04-01'
    GROUP BY ALL
), discounted AS (
    SELECT *, recency_score * pow(0.7, row_number() OVER same_category - 1) AS score
    FROM recent
    WINDOW same_category AS (
        PARTITION BY user_id, category ORDER BY printf('%.11e', recency_score)::DOUBLE DESC, content_id
    )
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY printf('%.11e', score)::DOUBLE DESC, content_id) AS rank,
       content_id, category, recency_score, score
FROM discounted
QUALIFY rank <= 10
