SELECT host, count(*) AS visits FROM mobile_visits WHERE host IS NOT NULL GROUP BY host
