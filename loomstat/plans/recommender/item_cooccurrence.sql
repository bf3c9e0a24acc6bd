WITH likes AS (
    SELECT DISTINCT user_id, content_id FROM interactions WHERE rating >= 3.5 AND NOT isnan(rating)
)
SELECT a.content_id AS item_a, b.content_id AS item_b, count(*) AS n_users
FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.content_id < b.content_id
GROUP BY ALL
