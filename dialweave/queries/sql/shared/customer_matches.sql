-- uses: customers requests
-- The active customer lines of the requested identity keys.
SELECT guid, number, regexp_extract(file_path, '(?s)^(.*)/', 1) AS source
FROM customers
JOIN (SELECT sfz, arg_max(guid, line_id) AS guid FROM requests WHERE guid IS NOT NULL GROUP BY sfz)
    ON identity = sfz
WHERE active
