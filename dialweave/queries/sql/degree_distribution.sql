-- uses: degrees
SELECT degree AS contacts, count(*) AS numbers,
    sum(count(*)) OVER (ORDER BY degree) / sum(count(*)) OVER () AS kept_share,
    (sum(sum(degree * (degree - 1))) OVER (ORDER BY degree))::BIGINT AS two_hop_paths
FROM degrees
GROUP BY degree
