-- uses: lists subjects
SELECT subject, try_cast(period AS INT) AS period_no, list_text AS peer_list
FROM lists JOIN subjects ON owner = subject
WHERE list_text IS NOT NULL AND regexp_full_match(period, '[0-9]{1,9}')
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY period_no, line_id) = 1
