-- uses: call_sides
-- Different numbers that share a call, from both ends.
SELECT DISTINCT number, peer FROM call_sides WHERE number <> peer
