-- Pair lines of three or more fields, whose figures may be as large as a BIGINT. An unreadable one is null.
SELECT line_id, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
    field[1] AS owner, field[2] AS peer,
    CASE WHEN regexp_full_match(field[3], '[0-9]+') THEN try_cast(field[3] AS BIGINT) END AS total,
    CASE WHEN regexp_full_match(field[4], '[0-9]+') THEN try_cast(field[4] AS BIGINT) END AS periods,
    total IS NOT NULL AND (periods IS NOT NULL OR len(field) = 3) AS is_valid
FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS field FROM pair_lines)
WHERE len(field) >= 3
