-- uses: requests
WITH texts AS (
    SELECT line_id, field, field[-1] AS spelled
    FROM (SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS field FROM crm_lines)
    WHERE len(field) >= 6
    UNION ALL
    SELECT NULL, NULL, sfz FROM requests WHERE sfz IS NOT NULL
),
keyed AS (
    SELECT line_id, field,
        translate(
            regexp_replace(spelled, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS lookup_key
    FROM texts
),
cells AS (
    SELECT lookup_key, position, arg_max(field[position], line_id) AS cell
    FROM keyed, range(1, 6) AS columns (position)
    WHERE field[position] <> ''
    GROUP BY ALL
)
SELECT lookup_key, value_column,
    CASE
        WHEN cell IS NOT NULL THEN 'hit'
        WHEN lookup_key IN (SELECT lookup_key FROM cells) THEN 'no_cell'
        ELSE 'no_row'
    END AS outcome,
    coalesce(cell, '') AS cell_value
FROM (
    SELECT DISTINCT lookup_key, unnest(['age', 'opened']) AS value_column, unnest([2, 5]) AS position
    FROM keyed WHERE field IS NULL
)
LEFT JOIN cells USING (lookup_key, position)
