SELECT record_id, count(*) AS copies, count(DISTINCT (caller, callee, start_ts, duration_s)) AS versions,
    min(folder_month) AS first_month, max(folder_month) AS last_month
FROM call_records
GROUP BY record_id
HAVING copies > 1
