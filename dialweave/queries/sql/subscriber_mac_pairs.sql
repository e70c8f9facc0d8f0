-- uses: mac_pairs
SELECT * FROM mac_pairs
