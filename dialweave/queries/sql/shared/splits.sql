-- The nine keys that cut the distinct keys into ten equal ranges.
SELECT (keys_below // step)::INT AS split_no, row_key AS split_key, keys_below
FROM (
    SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS keys_below, count(*) OVER () // 10 AS step
    FROM (SELECT DISTINCT row_key FROM keyed_puts)
)
WHERE keys_below % nullif(step, 0) = 0 AND keys_below BETWEEN step AND 9 * step
