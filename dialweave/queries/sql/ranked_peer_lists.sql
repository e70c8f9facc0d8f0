-- uses: summed_pairs
WITH within_limit AS (SELECT * FROM summed_pairs QUALIFY count(*) OVER (PARTITION BY folder, owner) <= 100),
latest AS (
    SELECT folder, owner, peer, arg_max(total, line_id) AS total
    FROM within_limit
    WHERE total IS NOT NULL
    GROUP BY ALL
)
SELECT folder, owner, count(*) AS peers,
    string_agg(peer || ':' || total || '|', '' ORDER BY total DESC, peer) AS peer_list
FROM latest
GROUP BY ALL
