-- The usable lines of the three code lists.
SELECT line_id, 'area' AS kind, left(trim(line, ' ' || chr(9)), 6) AS code, NULL::VARCHAR AS city
FROM code_lines
WHERE file_name = 'areas.txt' AND regexp_full_match(code, '[0-9]{6}')
UNION ALL
SELECT line_id, 'segment', field[2], field[1]
FROM (
    SELECT line_id,
        CASE file_name
            WHEN 'segments.tsv' THEN string_split(line, chr(9))
            WHEN 'segments.csv' THEN string_split(replace(line, '"', ''), ',')
        END AS field
    FROM code_lines
)
WHERE regexp_full_match(field[2], '[0-9]{7}')
