-- uses: lists subjects
SELECT line_id, subject, list_text AS peer_list
FROM lists JOIN subjects ON owner = subject
WHERE list_text IS NOT NULL
