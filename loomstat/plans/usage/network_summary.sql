WITH edges AS (
    SELECT user_id AS a, shared_by AS b FROM interactions WHERE a IS NOT NULL AND b IS NOT NULL
    UNION
    SELECT shared_by, user_id FROM interactions WHERE user_id IS NOT NULL AND shared_by IS NOT NULL
), corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS a
    FROM edges x JOIN edges y ON y.a = x.b AND x.a < x.b AND y.a < y.b JOIN edges z ON z.a = x.a AND z.b = y.b
), nodes AS (
    SELECT a AS user_id, degree, count(corners.a) AS n_triangles,
           if(degree < 2, 0, 2 * n_triangles / degree / (degree - 1)) AS clustering
    FROM (SELECT a, count(*) FILTER (a <> b) AS degree FROM edges GROUP BY a) LEFT JOIN corners USING (a)
    GROUP BY a, degree
), size AS (
    SELECT count(*) AS n_edges FROM edges WHERE a <= b
)
SELECT count(user_id) AS n_nodes, n_edges, 2 * n_edges / nullif(n_nodes, 0) AS avg_degree,
       coalesce(sum(n_triangles), 0) // 3 AS n_triangles, avg(clustering) AS avg_clustering
FROM size LEFT JOIN nodes ON true
GROUP BY n_edges
