-- uses: call_sides degrees personal_contacts subjects
WITH RECURSIVE reached (number, hops, nearest_subject) USING KEY (number) AS (
    SELECT subject, 0, subject
    FROM subjects
    WHERE subject IN (SELECT number FROM call_sides)
      AND subject NOT IN (SELECT number FROM degrees WHERE degree > 100)
    UNION ALL
    SELECT peer, min(hops) + 1, min(nearest_subject)
    FROM reached JOIN personal_contacts USING (number)
    WHERE peer NOT IN (SELECT number FROM recurring.reached)
    GROUP BY peer
)
SELECT * FROM reached
