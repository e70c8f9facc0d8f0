WITH marked AS (
    SELECT *, row_number() OVER in_order AS place, device_id IS DISTINCT FROM lag(device_id) OVER in_order AS changed
    FROM mobile_visits
    WHERE visit_ts IS NOT NULL AND device_id <> '' AND subscriber NOT IN ('', 'none')
    WINDOW in_order AS (PARTITION BY subscriber ORDER BY visit_ts, visit_id, device_id)
)
SELECT subscriber, spell_no, device_id, min(visit_ts) AS first_seen, max(visit_ts) AS last_seen, count(*) AS visits
FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY subscriber ORDER BY place) AS spell_no FROM marked)
GROUP BY ALL
