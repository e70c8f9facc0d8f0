-- Each key's newest write, with the number of its writes.
SELECT *, count(*) OVER (PARTITION BY row_key) AS puts
FROM keyed_puts
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY written_at DESC, put_id DESC) = 1
