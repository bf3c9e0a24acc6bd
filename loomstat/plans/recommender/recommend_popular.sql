WITH items AS (
    SELECT content_id, count(*) AS n_interactions, count(*) FILTER (is_favorite) / count(*) AS favorite_rate
    FROM interactions
    WHERE content_id IS NOT NULL
    GROUP BY content_id
    HAVING count(*) >= 10
)
SELECT row_number() OVER (ORDER BY favorite_rate DESC, n_interactions DESC, content_id) AS rank, *
FROM items
QUALIFY rank <= 10
