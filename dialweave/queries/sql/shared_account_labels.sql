-- uses: account_counts cases
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY subscriber ORDER BY sightings DESC, account) AS account_rank,
        row_number() OVER (PARTITION BY account ORDER BY sightings DESC, subscriber) AS user_rank,
        count(*) OVER (PARTITION BY account) AS users
    FROM account_counts
),
named AS (
    SELECT subject, caseid, own.account_rank, arg_min(other.subscriber, other.user_rank) AS co_user
    FROM cases
    JOIN ranked AS own ON own.subscriber = subject AND own.users <= 100
    JOIN ranked AS other ON other.account = own.account AND other.subscriber <> subject
    GROUP BY ALL
)
SELECT subject, co_user, caseid, max(account_rank) AS account_place,
    row_number() OVER (PARTITION BY subject ORDER BY max(account_rank) DESC) - 1 AS label_no
FROM named
GROUP BY subject, co_user, caseid
