-- uses: call_sides cases
-- The five second-degree numbers whose recent contacts best match each subject's earlier ones.
WITH sides AS (
    SELECT *, count(*) OVER (PARTITION BY recent, number) AS degree
    FROM (SELECT DISTINCT recent, number, peer FROM call_sides)
    QUALIFY degree <= 100
),
walks AS (
    SELECT subject, caseid, onward.number AS contact, onward.degree, onward.peer AS candidate
    FROM cases
    JOIN sides AS own ON own.number = subject AND NOT own.recent
    JOIN sides AS onward ON onward.number = own.peer AND NOT onward.recent
)
SELECT subject, candidate, caseid, count(*) AS overlap, sum(1 / weight) AS score,
    (row_number() OVER (PARTITION BY subject ORDER BY round(score, 6) DESC, candidate) - 1)::INT AS label_no
FROM (SELECT DISTINCT subject, caseid, candidate FROM walks WHERE candidate <> subject)
JOIN (SELECT DISTINCT subject, contact, degree FROM walks) AS known USING (subject)
JOIN sides ON sides.recent AND sides.number = candidate AND sides.peer = contact
LEFT JOIN degree_weights ON idx = known.degree AND weight > 0
GROUP BY subject, candidate, caseid
HAVING overlap > 2 AND score > 0
QUALIFY label_no < 5
