-- uses: similar_callers
WITH owners AS (
    SELECT field[3] AS number, arg_max(upper(field[-1]), line_id) AS owner
    FROM (SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS field FROM crm_lines)
    WHERE length(field[-1]) = 18
    GROUP BY ALL
)
SELECT label_no, count(*) AS labels, count(ours.owner = theirs.owner) AS checkable,
    count(*) FILTER (ours.owner = theirs.owner) AS confirmed, confirmed / nullif(checkable, 0) AS confirmed_share
FROM similar_callers
LEFT JOIN owners AS ours ON ours.number = subject
LEFT JOIN owners AS theirs ON theirs.number = candidate
GROUP BY label_no
