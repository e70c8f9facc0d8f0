-- Pair lines of three or more fields. An unreadable count is null and makes the line invalid.
SELECT line_id, file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
    field[1] AS owner, field[2] AS peer,
    CASE WHEN regexp_full_match(field[3], '[0-9]{1,9}') THEN field[3]::BIGINT END AS total,
    CASE WHEN regexp_full_match(field[4], '[0-9]{1,9}') THEN field[4]::BIGINT END AS periods,
    total IS NOT NULL AND (periods IS NOT NULL OR len(field) = 3) AS is_valid
FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS field FROM pair_lines)
WHERE len(field) >= 3
