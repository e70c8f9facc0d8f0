-- uses: calls
SELECT folder_month, outcome, count(*) AS records, count(DISTINCT record_id) AS distinct_ids,
    count(*) / sum(count(*)) OVER (PARTITION BY folder_month) AS month_share
FROM (
    SELECT *,
        CASE
            WHEN coalesce(caller, '') = '' OR coalesce(callee, '') = '' THEN 'missing'
            WHEN length(caller) < 11 OR length(callee) < 11 THEN 'too_short'
            WHEN right(caller, 11) || right(callee, 11) IN (SELECT caller || callee FROM calls) THEN 'kept'
            ELSE 'unlisted_prefix'
        END AS outcome
    FROM call_records
)
GROUP BY folder_month, outcome
