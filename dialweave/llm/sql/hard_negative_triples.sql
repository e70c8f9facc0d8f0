-- For every fiftieth vector, its five best rows of the same label, each with the three best rows of other labels
-- that reach 50% to 95% of its score.
WITH usable AS (
    SELECT
        vec_id,
        CASE WHEN vec_id % 7 = 0 THEN (CAST(label AS BIGINT) + 1) % 10 ELSE label END AS label,
        list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS weights
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT
        anchor.vec_id AS anchor_id,
        other.vec_id,
        anchor.label = other.label AS alike,
        CAST(
            coalesce(list_sum(list_transform(list_zip(anchor.weights, other.weights), lambda w: w[1] * w[2])), 0)
            AS BIGINT
        ) AS score
    FROM usable AS anchor
    JOIN usable AS other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score,
        CAST(row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) AS INTEGER) AS positive_rank
    FROM scored
    WHERE alike
    QUALIFY positive_rank <= 5
)
SELECT
    anchor_id,
    positive_id,
    CAST(row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id AS negative_id,
    positive_score,
    score AS negative_score,
    positive_rank
FROM positives
JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
