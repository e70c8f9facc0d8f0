-- Each requested digest in lower case, with its last spelling.
SELECT lower(spelling) AS lookup_key, arg_max(spelling, line_id) AS requested
FROM (
    SELECT line_id, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS spelling
    FROM request_lines
    WHERE list_name = 'digests'
)
GROUP BY ALL
