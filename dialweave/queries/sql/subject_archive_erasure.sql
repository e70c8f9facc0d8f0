-- uses: subjects
WITH erased AS (SELECT coalesce(list(subject), []) AS numbers FROM subjects WHERE subject <> ''),
other_lists AS (
    SELECT line_id, file_path, line, field, string_split(field[2], '|') AS piece,
        [n FOR n IN range(1, len(piece) + 1) IF NOT list_contains(numbers, split_part(piece[n], ':', 1))] AS kept
    FROM (SELECT *, string_split(line, chr(9)) AS field FROM list_lines), erased
    WHERE NOT list_contains(numbers, field[1])
)
SELECT 'pairs' AS archive, line_id, file_path, line, 0::BIGINT AS entries_cut
FROM pair_lines, erased
WHERE NOT list_has_any(numbers, string_split(line, chr(9))[1:2])
UNION ALL
SELECT 'lists', line_id, file_path,
    CASE WHEN piece IS NULL THEN line ELSE array_to_string(
        [field[1], concat(array_to_string([piece[n] || if(n < len(piece), '|', '') FOR n IN kept], ''))] || field[3:],
        chr(9)
    ) END,
    coalesce(len(piece) - len(kept), 0)
FROM other_lists
