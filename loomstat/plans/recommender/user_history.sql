WITH tagged AS (
    SELECT taggable_id AS content_id, string_agg(tag_name, ' ' ORDER BY tag_name) AS tags
    FROM taggings
    WHERE taggable_type = 'Content'
    GROUP BY ALL
), history AS (
    SELECT user_id, content_id, count(*) AS n_interactions, max(created_at) AS last_interaction
    FROM interactions JOIN content_catalog USING (content_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, content_id
    HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, content_id) <= 50
)
SELECT history.*, title, tags, n_interactions / max(n_interactions) OVER (PARTITION BY user_id) AS interaction_score
FROM history JOIN content_catalog USING (content_id) LEFT JOIN tagged USING (content_id)
