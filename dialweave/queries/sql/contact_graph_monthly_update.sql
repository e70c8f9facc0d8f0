-- uses: stored_pairs
SELECT owner, peer, calls, periods FROM stored_pairs
