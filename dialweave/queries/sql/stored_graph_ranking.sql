-- uses: stored_pairs
SELECT owner, peer, calls, periods,
    count(*) OVER (PARTITION BY owner) AS peers,
    row_number() OVER (PARTITION BY owner ORDER BY calls DESC, peer) AS calls_place,
    row_number() OVER (PARTITION BY owner ORDER BY periods DESC NULLS LAST, peer) AS periods_place
FROM stored_pairs
