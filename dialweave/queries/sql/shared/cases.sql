-- uses: requests
SELECT tel AS subject, arg_max(caseid, line_id) AS caseid
FROM requests
WHERE tel IS NOT NULL AND caseid IS NOT NULL
GROUP BY tel
