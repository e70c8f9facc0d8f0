-- Customer lines of six or more fields, trailing empty ones dropped.
SELECT line_id, file_path, field[3] AS number, field[4] = '0' AS active, field[-1] AS identity
FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS field FROM crm_lines)
WHERE len(field) >= 6
