-- uses: lists entries subjects
WITH periods AS (
    SELECT DISTINCT period, CASE WHEN regexp_full_match(period, '[0-9]+') THEN period::HUGEINT END AS period_no
    FROM lists
),
sides AS (
    SELECT *, count(*) OVER (PARTITION BY recent, owner) AS degree
    FROM (
        SELECT DISTINCT coalesce(period_no = (SELECT max(period_no) FROM periods), false) AS recent, owner, member
        FROM entries LEFT JOIN periods USING (period)
    )
    QUALIFY degree <= 100
),
walks AS (
    SELECT subject, onward.owner AS contact, onward.degree, onward.member AS candidate
    FROM subjects
    JOIN sides AS own ON own.owner = subject AND NOT own.recent
    JOIN sides AS onward ON onward.owner = own.member AND NOT onward.recent
),
best AS (
    SELECT subject, candidate, count(*) AS overlap, sum(1 / weight) AS score
    FROM (SELECT DISTINCT subject, candidate FROM walks WHERE candidate <> subject)
    JOIN (SELECT DISTINCT subject, contact, degree FROM walks) AS known USING (subject)
    JOIN sides ON sides.recent AND sides.owner = candidate AND sides.member = contact
    LEFT JOIN degree_weights ON idx = known.degree AND weight > 0
    GROUP BY subject, candidate
    HAVING overlap > 2 AND score > 0
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY round(score, 6) DESC, candidate) <= 5
)
SELECT subject,
    string_agg(printf('%s:%d:%.2f|', candidate, overlap, round(score, 2)), '' ORDER BY round(score, 6) DESC, candidate)
        AS ranking
FROM best
GROUP BY subject
