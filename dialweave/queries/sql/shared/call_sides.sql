-- uses: calls
-- Every call once from each end. A call is recent if it lies in the latest monthly folder.
SELECT *, folder_month = (SELECT max(folder_month) FROM call_records) AS recent
FROM (
    SELECT folder_month, caller AS number, callee AS peer FROM calls
    UNION ALL
    SELECT folder_month, callee, caller FROM calls
)
