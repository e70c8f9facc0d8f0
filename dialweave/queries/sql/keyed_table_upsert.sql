-- uses: keyed_table
SELECT row_key, cell_value, written_at, put_id FROM keyed_table
