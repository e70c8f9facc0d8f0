-- uses: contacts degrees
-- A pair with three common contacts has one besides the busiest number, so that one need not propose pairs.
WITH sets AS (SELECT number, list(peer) AS peers FROM contacts GROUP BY number),
proposed AS (
    SELECT DISTINCT one.number AS number_a, two.number AS number_b
    FROM contacts AS one JOIN contacts AS two USING (peer)
    WHERE one.number < two.number AND peer <> (SELECT arg_max(number, degree) FROM degrees)
)
SELECT number_a, number_b, len(list_intersect(a.peers, b.peers)) AS overlap,
    overlap / (len(a.peers) + len(b.peers) - overlap) AS similarity
FROM proposed JOIN sets AS a ON a.number = number_a JOIN sets AS b ON b.number = number_b
WHERE overlap > 2 AND similarity >= 0.5
