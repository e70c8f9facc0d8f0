SELECT host, count(*) AS visits, row_number() OVER (ORDER BY count(*) DESC, host) AS place
FROM mobile_visits
WHERE host IS NOT NULL
GROUP BY host
QUALIFY place <= 100000
