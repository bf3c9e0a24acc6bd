WITH items AS (
    SELECT user_id, content_id, min(created_at) AS first_use, count(*) AS n
    FROM interactions
    WHERE user_id IS NOT NULL AND content_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, sum(n) AS n_rows, list(content_id ORDER BY first_use, content_id) AS basket FROM items GROUP BY user_id
