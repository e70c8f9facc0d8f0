-- uses: keyed_table
WITH tagged AS (
    SELECT field[2] AS lookup_key, arg_max(field[1], line_id) AS tag
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS field FROM request_lines)
    WHERE list_name = 'tagged' AND len(field) >= 2
    GROUP BY ALL
)
SELECT lookup_key,
    CASE WHEN row_key IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
    CASE WHEN row_key IS NULL THEN tag ELSE coalesce(cell_value, '') END AS payload
FROM tagged LEFT JOIN keyed_table ON row_key = lookup_key
