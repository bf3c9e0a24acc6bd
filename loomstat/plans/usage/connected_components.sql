WITH RECURSIVE edges AS (
    SELECT user_id AS a, shared_by AS b FROM interactions WHERE a IS NOT NULL AND b IS NOT NULL
    UNION
    SELECT shared_by, user_id FROM interactions WHERE user_id IS NOT NULL AND shared_by IS NOT NULL
), labels(user_id, component) USING KEY (user_id) AS (
    SELECT DISTINCT a, a FROM edges
    UNION ALL
    SELECT b, min(changed.component)
    FROM labels changed JOIN edges ON a = changed.user_id JOIN recurring.labels known ON known.user_id = b
    WHERE changed.component < known.component
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size, count(DISTINCT component) OVER () AS n_components
FROM labels
