-- uses: requests
SELECT DISTINCT tel AS subject FROM requests WHERE tel IS NOT NULL
