-- uses: customers
SELECT number, count(DISTINCT identity) AS identities,
    count(DISTINCT regexp_extract(file_path, '(?s)^(.*)/', 1)) AS sources, count(*) AS records
FROM customers
WHERE active AND number <> ''
GROUP BY number
HAVING identities > 1
