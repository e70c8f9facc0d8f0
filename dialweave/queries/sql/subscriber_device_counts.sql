SELECT subscriber, device_id, count(*) AS visits
FROM mobile_visits
WHERE subscriber <> '' AND device_id <> ''
GROUP BY ALL
