-- uses: raw_stops_merge, raw_stop_times_merge
WITH RECURSIVE stops AS (
    SELECT
        stop_id, stop_name, nullif(parent_station, '') AS parent,
        (SELECT count(*) FROM raw_stop_times_merge c WHERE c.stop_id = s.stop_id) AS own_departures
    FROM raw_stops_merge s
    WHERE stop_id IS NOT NULL
), rooted AS (
    SELECT stop_id, stop_id AS root_stop_id, stop_name AS root_stop_name, 0 AS depth
    FROM stops
    WHERE parent IS NULL OR parent NOT IN (SELECT stop_id FROM stops)
    UNION ALL
    SELECT child.stop_id, root_stop_id, root_stop_name, depth + 1
    FROM rooted JOIN stops child ON child.parent = rooted.stop_id
)
SELECT
    stop_id, root_stop_id, root_stop_name, depth, own_departures,
    if(depth IS NULL, NULL, sum(own_departures) OVER (PARTITION BY root_stop_id))::BIGINT AS station_departures
FROM stops LEFT JOIN rooted USING (stop_id)
