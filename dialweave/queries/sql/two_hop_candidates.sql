-- uses: personal_contacts subjects
SELECT subject, candidate, overlap, direct.peer IS NOT NULL AS is_contact
FROM (
    SELECT subject, onward.peer AS candidate, count(*) AS overlap
    FROM subjects
    JOIN personal_contacts AS own ON own.number = subject
    JOIN personal_contacts AS onward ON onward.number = own.peer AND onward.peer <> subject
    GROUP BY ALL
)
LEFT JOIN personal_contacts AS direct ON direct.number = subject AND direct.peer = candidate
