-- The archived call pairs merged with every month of calls.
-- uses: pairs call_sides
SELECT owner, peer, sum(total)::BIGINT AS calls, sum(periods)::BIGINT AS periods
FROM (
    SELECT owner, peer, total, periods FROM pairs WHERE is_valid AND starts_with(file_path, 'pairs/calls/')
    UNION ALL
    SELECT number, peer, count(*), 1 FROM call_sides GROUP BY folder_month, number, peer
)
GROUP BY owner, peer
