-- uses: broadband
-- For every URL of both networks: its parsed host, and whether it exposes a phone number.
SELECT url,
    CASE
        WHEN regexp_full_match(url, '([^% ]|%[0-9A-Fa-f]{2})*')
            AND regexp_full_match(bare, '[A-Za-z0-9.-]*')
            AND NOT regexp_matches(bare, '(?i)\.html?$')
        THEN bare
        ELSE ''
    END AS parsed_host,
    regexp_matches(url, '(?s).[^0-9]1[0-9]{10}[^0-9]') AS exposes
FROM (
    SELECT url,
        regexp_extract(regexp_replace(url, '(?i)^https?://', ''), '^[^/?#]*') AS authority,
        regexp_replace(regexp_replace(authority, '(?s)^.*@', ''), ':[0-9]*$', '') AS bare
    FROM (SELECT url FROM mobile_visits UNION SELECT unnest([field[5], field[-1]]) FROM broadband)
)
