-- uses: digests keyed_table
SELECT lookup_key, requested, coalesce(cell_value, '') AS cell_value
FROM digests JOIN keyed_table ON row_key = lookup_key
