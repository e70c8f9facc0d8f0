-- uses: visits
-- The plain text of every URL and referrer whose escapes are well formed. Each is cut into UTF-8 sequences,
-- whole or broken off, so that a broken one can be replaced by U+FFFD.
SELECT encoded,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(
            replace(encoded, '+', ' '),
            '(?i)[^%]+|%(?:C[2-9A-F]|D.)%[89AB].'
            || '|%(?:E0%[AB]|ED%[89]|E[1-9A-CEF]%[89AB]).(?:%[89AB].)?'
            || '|%(?:F0%[9AB]|F4%8|F[1-3]%[89AB]).(?:%[89AB].){0,2}|%..'
        ),
        lambda piece: coalesce(try(url_decode(piece)), chr(65533))
    ), ''), '') AS plain
FROM (SELECT url AS encoded FROM visits UNION SELECT referrer FROM visits)
WHERE regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{2})*')
