SELECT user_id, count(*) AS n_interactions, count(DISTINCT content_id) AS n_items, max(created_at) AS last_activity,
       row_number() OVER (ORDER BY count(*) DESC, max(created_at) DESC, user_id) = 1 AS is_top
FROM interactions
WHERE user_id IS NOT NULL AND created_at >= TIMESTAMP '2024-04-01' - INTERVAL 30 DAY
GROUP BY user_id
HAVING n_interactions >= 10 AND n_items >= 3
