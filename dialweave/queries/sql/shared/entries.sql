-- uses: lists
-- One row per non-empty list entry.
SELECT *, split_part(entry, ':', 1) AS member,
    CASE WHEN regexp_full_match(split_part(entry, ':', 2), '[0-9]{1,9}')
        THEN split_part(entry, ':', 2)::BIGINT
    END AS calls
FROM (
    SELECT line_id, folder, period, owner, unnest(items) AS entry, generate_subscripts(items, 1)::INT AS entry_no
    FROM lists
)
