-- uses: call_sides
SELECT number, count(*) AS peers, sum(pair_calls)::BIGINT AS calls,
    string_agg(peer || ':' || pair_calls || '|', '' ORDER BY pair_calls DESC, peer) AS by_calls,
    string_agg(peer || ':' || periods || '|', '' ORDER BY periods DESC, peer) AS by_months
FROM (
    SELECT number, peer, count(*) AS pair_calls, count(DISTINCT folder_month) AS periods
    FROM call_sides
    GROUP BY ALL
)
GROUP BY number
HAVING count(*) <= 100
