WITH history AS (
    SELECT user_id, content_id, count(*) AS n_interactions, max(created_at) AS last_interaction
    FROM interactions JOIN content_catalog USING (content_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, content_id
    HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, content_id) <= 50
), pairs AS (
    SELECT user_id, content_id, coalesce(like_count, 0) / total_interactions AS base,
           n_interactions IS NOT NULL AS familiar
    FROM (SELECT DISTINCT user_id FROM history)
    JOIN content_catalog ON total_interactions > 0
    LEFT JOIN history USING (user_id, content_id)
), lists AS (
    SELECT *, 'boosted' AS list_name, if(familiar, base * 1.2, base) AS score FROM pairs
    UNION ALL
    SELECT *, 'unseen', base FROM pairs WHERE NOT familiar
)
SELECT user_id, list_name, row_number() OVER (PARTITION BY user_id, list_name ORDER BY score DESC, content_id) AS rank,
       content_id, score, familiar
FROM lists
QUALIFY rank <= 10
