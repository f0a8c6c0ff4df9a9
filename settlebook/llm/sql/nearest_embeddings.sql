WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c USING (place)
    WHERE q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
