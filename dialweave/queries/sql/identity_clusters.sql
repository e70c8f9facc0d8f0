-- uses: sightings
WITH RECURSIVE known AS (SELECT * FROM mobile_visits WHERE subscriber NOT IN ('', 'none')),
uses AS (
    SELECT *
    FROM (
        SELECT subscriber, 'device ' || device_id AS thing FROM known WHERE device_id <> ''
        UNION
        SELECT subscriber, 'account ' || account FROM sightings
    )
    QUALIFY count(*) OVER (PARTITION BY thing) <= 100
),
ties AS (SELECT DISTINCT one.subscriber, two.subscriber AS other FROM uses AS one JOIN uses AS two USING (thing)),
clusters (subscriber, cluster_id) USING KEY (subscriber) AS (
    SELECT DISTINCT subscriber, subscriber FROM known
    UNION ALL
    SELECT ties.other, min(clusters.cluster_id)
    FROM clusters
    JOIN ties USING (subscriber)
    JOIN recurring.clusters AS so_far ON so_far.subscriber = ties.other
    WHERE clusters.cluster_id < so_far.cluster_id
    GROUP BY ties.other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
