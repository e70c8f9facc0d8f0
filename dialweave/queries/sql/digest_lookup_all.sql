-- uses: digests keyed_table
SELECT lookup_key, requested, row_key IS NOT NULL AS found, coalesce(cell_value, '') AS cell_value
FROM digests LEFT JOIN keyed_table ON row_key = lookup_key
