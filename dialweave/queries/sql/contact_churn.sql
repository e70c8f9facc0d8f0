-- uses: call_sides
WITH calendar AS (
    SELECT folder_month, lag(folder_month) OVER (ORDER BY folder_month) AS previous
    FROM (SELECT DISTINCT folder_month FROM call_records)
    QUALIFY previous IS NOT NULL
),
changes AS (
    SELECT calendar.folder_month, number, peer,
        bool_or(call_sides.folder_month = previous) AS was_contact,
        bool_or(call_sides.folder_month <> previous) AS is_contact
    FROM calendar JOIN call_sides ON call_sides.folder_month IN (calendar.folder_month, previous)
    WHERE number <> peer
    GROUP BY ALL
)
SELECT folder_month, number,
    count(*) FILTER (was_contact AND is_contact) AS kept,
    count(*) FILTER (NOT was_contact) AS gained,
    count(*) FILTER (NOT is_contact) AS lost
FROM changes
GROUP BY ALL
