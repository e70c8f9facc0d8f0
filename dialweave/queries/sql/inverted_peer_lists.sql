-- uses: entries
WITH within_limit AS (
    SELECT * REPLACE (try_cast(regexp_extract(split_part(entry, ':', 2), '^[0-9]+$') AS BIGINT) AS calls)
    FROM entries
    QUALIFY count(*) OVER (PARTITION BY folder, member) <= 100
),
latest AS (
    SELECT *
    FROM within_limit
    WHERE calls IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, member, owner ORDER BY line_id DESC, entry_no DESC) = 1
)
SELECT folder, member, count(*) AS owners,
    string_agg(owner || ':' || calls || '|', '' ORDER BY calls DESC, owner) AS owner_list
FROM latest
GROUP BY ALL
