-- uses: digests
WITH loaded AS (
    SELECT *, CASE WHEN place <= third THEN 1 WHEN place <= 2 * third THEN 2 ELSE 3 END AS load_no
    FROM (SELECT *, row_number() OVER (ORDER BY put_id) AS place, count(*) OVER () // 3 AS third FROM keyed_puts)
),
split_keys AS (
    SELECT row_key AS split_key
    FROM (
        SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS below, count(*) OVER () // 10 AS step
        FROM (SELECT DISTINCT row_key FROM loaded WHERE load_no = 1)
    )
    WHERE below % nullif(step, 0) = 0 AND below BETWEEN step AND 9 * step
),
stages AS (SELECT unnest([1, 2, 3]) AS load_no),
stored AS (
    SELECT stages.load_no, row_key, cell_value
    FROM stages JOIN loaded ON loaded.load_no <= stages.load_no
    QUALIFY row_number() OVER (PARTITION BY stages.load_no, row_key ORDER BY written_at DESC, put_id DESC) = 1
)
SELECT stages.load_no, lookup_key, (SELECT count(*) FROM split_keys WHERE split_key <= lookup_key)::INT AS range_no,
    row_key IS NOT NULL AS found, coalesce(cell_value, '') AS cell_value
FROM stages CROSS JOIN digests
LEFT JOIN stored ON stored.load_no = stages.load_no AND row_key = lookup_key
