-- uses: keyed_table
SELECT row_key, coalesce(cell_value, '') AS cell_value
FROM keyed_table
WHERE row_key IN (SELECT split_part(line, chr(9), 1) FROM request_lines WHERE list_name = 'scan')
