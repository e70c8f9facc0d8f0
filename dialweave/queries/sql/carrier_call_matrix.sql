-- uses: calls
WITH carriers AS (
    SELECT prefix::VARCHAR AS digits,
        CASE
            WHEN prefix IN (133, 153, 177, 180, 181, 189) THEN 'a'
            WHEN prefix IN (130, 131, 132, 155, 156, 176, 185, 186) THEN 'b'
            WHEN prefix = 170 THEN 'other'
            ELSE 'c'
        END AS carrier
    FROM range(130, 190) AS prefixes (prefix)
)
SELECT folder_month, origin.carrier AS caller_carrier, target.carrier AS callee_carrier,
    count(*) AS calls, count(DISTINCT caller) AS callers,
    sum(CASE WHEN duration_s > 0 THEN duration_s ELSE 0 END)::BIGINT AS talk_seconds
FROM calls
JOIN carriers AS origin ON origin.digits = left(caller, 3)
JOIN carriers AS target ON target.digits = left(callee, 3)
GROUP BY ALL
