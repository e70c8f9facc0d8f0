-- uses: call_sides degrees
WITH RECURSIVE shares AS (
    SELECT number, peer, count(*) / sum(count(*)) OVER (PARTITION BY number) AS share
    FROM call_sides
    WHERE number <> peer
    GROUP BY number, peer
),
scores (iteration, number, score) AS (
    SELECT 0, number, 1 / count(*) OVER () FROM degrees
    UNION ALL
    SELECT iteration + 1, peer, 0.15 / (SELECT count(*) FROM degrees) + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (number)
    WHERE iteration < 20
    GROUP BY iteration, peer
)
SELECT number, score FROM scores WHERE iteration = 20
