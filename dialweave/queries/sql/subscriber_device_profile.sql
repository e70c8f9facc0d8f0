-- uses: mac_pairs
WITH main AS (
    SELECT subscriber, device_id, count(*) AS visits, count(*) OVER (PARTITION BY subscriber) AS devices
    FROM mobile_visits
    WHERE device_id <> ''
    GROUP BY subscriber, device_id
    QUALIFY row_number() OVER (PARTITION BY subscriber ORDER BY count(*) DESC, device_id) = 1
)
SELECT subscriber, coalesce(devices, 0) AS devices, device_id AS main_device,
    coalesce(main.visits, 0) AS main_visits, coalesce(macs, 0) AS macs
FROM (SELECT DISTINCT subscriber FROM mobile_visits WHERE subscriber NOT IN ('', 'none'))
LEFT JOIN main USING (subscriber)
LEFT JOIN (SELECT subscriber, count(*) AS macs FROM mac_pairs GROUP BY subscriber) USING (subscriber)
