-- For every fiftieth vector, the five others with the greatest inner product of their quantised components.
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT
        asking.vec_id AS query_id,
        held.vec_id,
        CAST(
            coalesce(list_sum(list_transform(list_zip(asking.weights, held.weights), lambda w: w[1] * w[2])), 0)
            AS BIGINT
        ) AS score
    FROM usable AS asking
    JOIN usable AS held ON asking.vec_id <> held.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
