-- uses: splits
SELECT coalesce(split_no, 0) AS range_no, coalesce(split_key, '') AS start_key,
    count(DISTINCT row_key) AS row_keys, count(*) AS puts,
    count(*) / min(count(*)) OVER () AS load_ratio, (sum(count(*)) OVER ())::BIGINT AS all_puts
FROM keyed_puts ASOF LEFT JOIN splits ON row_key >= split_key
GROUP BY split_no, split_key
