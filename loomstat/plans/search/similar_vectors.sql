WITH points AS (
    SELECT vec_id, label, [if(isfinite(x), x::DOUBLE, 0) FOR x IN embedding] AS v,
           sqrt(list_dot_product(v, v)) AS length
    FROM embeddings
    WHERE len(embedding) = 64
), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, b.label AS neighbor_label,
           coalesce(list_dot_product(a.v, b.v) / nullif(a.length * b.length, 0), 0) AS similarity
    FROM points a JOIN points b ON a.vec_id <> b.vec_id
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank,
       neighbor_id, neighbor_label, similarity
FROM pairs
QUALIFY rank <= 10
