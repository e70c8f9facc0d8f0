-- uses: codes customers
WITH used AS (
    SELECT 'area' AS kind, left(identity, 6) AS code, count(DISTINCT identity) AS users
    FROM customers WHERE regexp_matches(identity, '^[0-9]{6}') GROUP BY ALL
    UNION ALL
    SELECT 'segment', left(number, 7), count(DISTINCT number)
    FROM customers WHERE regexp_matches(number, '^[0-9]{7}') GROUP BY ALL
)
SELECT kind, code, coalesce(on_list, false) AS listed, coalesce(users, 0) AS used_by
FROM (SELECT DISTINCT kind, code, true AS on_list FROM codes)
FULL JOIN used USING (kind, code)
