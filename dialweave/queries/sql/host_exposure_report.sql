-- uses: broadband url_facts
SELECT parsed_host AS host, count(*) AS requests, count(*) FILTER (exposes) AS exposing,
    exposing / requests AS exposed_share, row_number() OVER (ORDER BY count(*) DESC, parsed_host) AS place
FROM (SELECT url FROM mobile_visits UNION ALL SELECT field[5] FROM broadband)
JOIN url_facts USING (url)
WHERE url <> ''
GROUP BY parsed_host
