WITH RECURSIVE pairs AS (
    SELECT DISTINCT user_id, content_id FROM interactions WHERE user_id IS NOT NULL AND content_id IS NOT NULL
), size AS (
    SELECT count(DISTINCT user_id) AS n_all FROM pairs
), holdings AS (
    SELECT DISTINCT user_id, []::BIGINT[] AS items FROM pairs
    UNION ALL
    SELECT user_id, list_append(items, content_id)
    FROM holdings JOIN pairs USING (user_id), size
    WHERE len(items) = 0 OR content_id > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, content_id) >= n_all
), sets AS (
    SELECT items, count(*) AS n FROM holdings WHERE len(items) > 0 GROUP BY items
)
SELECT array_to_string(a.items, ',') AS antecedent, array_to_string(c.items, ',') AS consequent,
       whole.n AS n_baskets, whole.n / n_all AS support, whole.n / a.n AS confidence, confidence / (c.n / n_all) AS lift
FROM size, sets whole
JOIN sets a ON list_has_all(whole.items, a.items)
JOIN sets c ON c.items = [item FOR item IN whole.items IF NOT list_contains(a.items, item)]
WHERE 2 * whole.n >= a.n
