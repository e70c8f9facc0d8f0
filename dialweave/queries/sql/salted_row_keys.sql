SELECT put_id, ((put_id % 20 + 20) % 20)::INT AS bucket_no,
    lower(lpad(hex(bucket_no), 16, '0') || lpad(hex(put_id), 16, '0')) AS salted_key, row_key, cell_value
FROM keyed_puts
