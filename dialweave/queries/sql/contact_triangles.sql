-- uses: contacts degrees
WITH edges AS (SELECT * FROM contacts WHERE number < peer),
corners AS (
    SELECT unnest([ab.number, ab.peer, bc.peer]) AS number
    FROM edges AS ab
    JOIN edges AS bc ON bc.number = ab.peer
    JOIN edges AS ac ON ac.number = ab.number AND ac.peer = bc.peer
)
SELECT degrees.number, degree AS contacts, count(corners.number) AS triangles,
    CASE WHEN degree > 1 THEN triangles / (degree * (degree - 1) / 2) ELSE 0 END AS cohesion
FROM degrees LEFT JOIN corners ON corners.number = degrees.number
GROUP BY degrees.number, degree
