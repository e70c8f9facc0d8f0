-- uses: call_sides
WITH history AS (
    SELECT *, count(*) OVER (PARTITION BY number) AS degree, count(*) OVER (PARTITION BY peer) AS peer_degree
    FROM (SELECT DISTINCT number, peer FROM call_sides WHERE NOT recent AND number <> peer)
    QUALIFY degree <= 40 AND peer_degree <= 100
),
tried AS (
    SELECT one.degree, met.number AS success
    FROM history AS one
    JOIN history AS two ON two.number = one.number AND one.peer < two.peer
    LEFT JOIN (SELECT DISTINCT number, peer FROM call_sides WHERE recent) AS met
        ON met.number = one.peer AND met.peer = two.peer
)
SELECT idx, count(degree) AS trials, count(success) AS successes, (trials + 2) / (successes + 1) AS weight
FROM range(41) AS indexes (idx) LEFT JOIN tried ON degree = idx
GROUP BY idx
