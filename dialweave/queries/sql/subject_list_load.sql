-- uses: requests
SELECT line_id, tel, caseid,
    CASE
        WHEN broken THEN 'broken'
        WHEN tel IS NULL OR caseid IS NULL THEN 'incomplete'
        WHEN line_id = max(line_id) FILTER (caseid IS NOT NULL) OVER (PARTITION BY tel) THEN 'kept'
        ELSE 'replaced'
    END AS status
FROM requests
