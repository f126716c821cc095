WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached
GROUP BY vec_id
