-- uses: call_sides
SELECT folder_month, number, peer, count(*) AS calls, 1::BIGINT AS periods
FROM call_sides
GROUP BY folder_month, number, peer
