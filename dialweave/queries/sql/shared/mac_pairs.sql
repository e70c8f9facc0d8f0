-- uses: visits
-- The last hardware address of each URL and each referrer, as twelve lower-case digits.
SELECT DISTINCT subscriber, lower(regexp_replace(written, '[:-]', '', 'g')) AS mac
FROM (
    SELECT subscriber,
        regexp_extract(unnest([url, referrer]), '(?s)^.+(([0-9A-Fa-f]{2}[:-]){5}[0-9A-Fa-f]{2})', 1) AS written
    FROM visits
)
WHERE subscriber IS NOT NULL AND written <> ''
