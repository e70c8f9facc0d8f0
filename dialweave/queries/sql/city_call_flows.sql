-- uses: calls codes
WITH cities AS (SELECT code, arg_max(city, line_id) AS city FROM codes WHERE kind = 'segment' GROUP BY code)
SELECT coalesce(origin.city, 'unknown') AS caller_city, coalesce(target.city, 'unknown') AS callee_city,
    count(*) AS calls, count(DISTINCT (caller, callee)) AS number_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY caller_city) AS outgoing_share
FROM calls
LEFT JOIN cities AS origin ON origin.code = left(caller, 7)
LEFT JOIN cities AS target ON target.code = left(callee, 7)
GROUP BY caller_city, callee_city
