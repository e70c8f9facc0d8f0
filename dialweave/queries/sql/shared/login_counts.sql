-- uses: broadband
-- How often each known login is seen with each chat account.
SELECT login, regexp_extract(referrer, 'uin=([^&]*)', 1) AS account, count(*) AS sightings
FROM (
    SELECT field[1] AS login, string_split(field[5], '/')[3] AS host,
        CASE WHEN regexp_full_match(field[4], '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN try(decode(from_base64(field[4])))
        END AS referrer
    FROM broadband
)
WHERE login NOT IN ('', 'none')
  AND (contains(host, 'sns.pic.example') OR contains(host, 'biz.pic.example'))
  AND NOT contains(referrer, 'uin=&')
  AND account <> ''
GROUP BY ALL
