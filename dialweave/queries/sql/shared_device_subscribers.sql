-- uses: pairs
WITH counts AS (
    SELECT subscriber, device_id, sum(total) AS total
    FROM (
        SELECT subscriber, device_id, 1 AS total FROM mobile_visits
        UNION ALL
        SELECT owner, peer, total FROM pairs WHERE starts_with(file_path, 'pairs/devices/') AND total IS NOT NULL
    )
    WHERE subscriber NOT IN ('', 'none') AND device_id <> ''
    GROUP BY ALL
)
SELECT device_id, count(*) AS subscribers, sum(total)::BIGINT AS visits,
    string_agg(subscriber || ':' || total || '|', '' ORDER BY total DESC, subscriber) AS user_list
FROM counts
GROUP BY device_id
HAVING count(*) BETWEEN 2 AND 100
