-- The request list's top-level attributes as text. A line that is no JSON object is broken.
SELECT line_id, object IS NULL AS broken,
    object ->> 'tel' AS tel, object ->> 'caseid' AS caseid, object ->> 'guid' AS guid, object ->> 'sfz' AS sfz
FROM (
    SELECT line_id, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM subject_lines
)
