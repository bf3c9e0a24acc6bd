WITH tagged AS (
    SELECT taggable_id AS content_id, string_agg(DISTINCT tag_name, ' ' ORDER BY tag_name) AS tags
    FROM taggings
    WHERE taggable_type = 'Content'
    GROUP BY ALL
), counts AS (
    SELECT content_id, count(*) AS n_interactions FROM interactions GROUP BY ALL HAVING count(*) >= 5
)
SELECT content_id, title, total_interactions, like_count, tags, n_interactions,
       n_interactions / max(n_interactions) OVER () AS interaction_score
FROM content_catalog JOIN counts USING (content_id) LEFT JOIN tagged USING (content_id)
