-- uses: sightings
SELECT subscriber, account, count(*) AS sightings FROM sightings GROUP BY ALL
