WITH unmarked AS (
    SELECT
        CASE WHEN line_id = min(line_id) OVER (PARTITION BY file_path) AND starts_with(line, chr(65279))
            THEN line[2:]
            ELSE line
        END AS line
    FROM crm_lines
)
SELECT field[1] AS name, count(*) AS records
FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS field FROM unmarked)
WHERE len(field) >= 2
GROUP BY ALL
