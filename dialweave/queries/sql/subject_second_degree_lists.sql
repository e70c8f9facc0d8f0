-- uses: entries listed_contacts subjects
SELECT subject, count(*) AS entries, count(DISTINCT entries.member) AS members,
    string_agg(entry || '|', '' ORDER BY line_id, entry_no) AS second_degree
FROM subjects
JOIN listed_contacts AS own ON own.owner = subject
JOIN entries ON entries.owner = own.member
WHERE entries.owner IN (SELECT owner FROM listed_contacts)
GROUP BY subject
