-- List lines. The list is null if nothing but tabs follows the owner.
SELECT line_id, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, string_split(file_path, '/')[-2] AS period,
    field[1] AS owner, field[2] AS list_text,
    list_filter(string_split(coalesce(field[2], ''), '|'), lambda entry: entry <> '') AS items
FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS field FROM list_lines)
