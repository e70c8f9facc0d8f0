-- uses: account_counts
SELECT account, count(*) AS subscribers, sum(seen)::BIGINT AS sightings,
    string_agg(subscriber || ':' || seen || '|', '' ORDER BY seen DESC, subscriber) AS user_list
FROM (
    SELECT subscriber, account, sightings AS seen
    FROM account_counts
    QUALIFY count(*) OVER (PARTITION BY subscriber) <= 100
)
GROUP BY account
HAVING count(*) <= 100
