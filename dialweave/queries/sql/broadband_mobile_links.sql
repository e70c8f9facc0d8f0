-- uses: account_counts login_counts
SELECT login, subscriber, count(*) AS accounts, sum(least(home.sightings, phone.sightings))::BIGINT AS strength
FROM (SELECT * FROM login_counts QUALIFY count(*) OVER (PARTITION BY account) <= 100) AS home
JOIN (SELECT * FROM account_counts QUALIFY count(*) OVER (PARTITION BY account) <= 100) AS phone USING (account)
GROUP BY ALL
