-- uses: listed_contacts subjects
SELECT subject, count(*) AS contacts,
    string_agg(own.member || ':' || theirs.degree || '|', '' ORDER BY own.member) AS contact_degrees
FROM subjects
JOIN listed_contacts AS own ON own.owner = subject
JOIN (SELECT DISTINCT owner, degree FROM listed_contacts) AS theirs ON theirs.owner = own.member
GROUP BY subject
