-- uses: pairs
WITH totals AS (
    SELECT folder, owner, peer, sum(total)::BIGINT AS total
    FROM pairs
    WHERE is_valid AND starts_with(file_path, 'pairs/calls/')
    GROUP BY ALL
)
SELECT folder, number_a, number_b, coalesce(forth, 0) AS a_to_b, coalesce(back, 0) AS b_to_a
FROM (SELECT folder, owner AS number_a, peer AS number_b, total AS forth FROM totals)
FULL JOIN (SELECT folder, peer AS number_a, owner AS number_b, total AS back FROM totals)
    USING (folder, number_a, number_b)
WHERE number_a < number_b AND a_to_b <> b_to_a
