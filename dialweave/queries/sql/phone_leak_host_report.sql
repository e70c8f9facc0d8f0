-- uses: broadband url_facts
SELECT line_id, parsed_host AS host, count(*) OVER (PARTITION BY parsed_host) AS host_total, url
FROM broadband JOIN url_facts ON url = field[-1]
WHERE exposes
