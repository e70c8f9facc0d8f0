-- uses: summed_pairs
SELECT owner, peer, sum(total)::BIGINT AS total, sum(periods)::BIGINT AS periods
FROM summed_pairs
WHERE is_valid
GROUP BY owner, peer
