-- uses: visits percent_decoded
WITH decoded AS (
    SELECT visit_id, host,
        [coalesce(url_form.plain, ''), coalesce(referrer_form.plain, ''), coalesce(cookie, '')] AS texts
    FROM visits
    LEFT JOIN percent_decoded AS url_form ON url_form.encoded = url
    LEFT JOIN percent_decoded AS referrer_form ON referrer_form.encoded = referrer
    WHERE host IS NOT NULL
)
SELECT visit_id, host, count(*) OVER (PARTITION BY host) AS host_total, array_to_string(texts, '|') AS detail
FROM decoded
WHERE list_bool_or(
    list_transform(texts, lambda one: regexp_matches(one[2:], '([0-9A-Fa-f]{2}[:,-]){5}[0-9A-Fa-f]{2}'))
)
