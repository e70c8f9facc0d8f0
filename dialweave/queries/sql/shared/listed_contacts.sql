-- uses: entries
-- The distinct members of each owner's lists, unless they are over 100.
SELECT owner, member, count(*) OVER (PARTITION BY owner) AS degree
FROM (SELECT DISTINCT owner, member FROM entries)
QUALIFY degree <= 100
