WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
        AND len([part FOR part IN embedding IF part <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, b FROM reachable JOIN links ON a = other
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reachable
GROUP BY vec_id
