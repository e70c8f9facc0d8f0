-- uses: call_sides
SELECT sha256('demo-salt:' || number) AS token_a, sha256('demo-salt:' || peer) AS token_b,
    count(*) AS calls, count(DISTINCT folder_month) AS active_months
FROM call_sides
WHERE token_a < token_b
GROUP BY ALL
