-- uses: raw_stops_merge, raw_routes_merge, raw_trips_merge, raw_stop_times_merge
WITH counted AS (
    SELECT 'raw_stops' AS table_name, count(*) AS checked_rows, unnest(map_entries(MAP {
        'stop_id not_null': count(*) - count(stop_id),
        'stop_lat range': count(*) FILTER (stop_lat NOT BETWEEN -90 AND 90),
        'stop_lon range': count(*) FILTER (stop_lon NOT BETWEEN -180 AND 180),
        'agency not_null': count(*) - count(agency),
        'agency accepted': count(*) FILTER (agency NOT IN (SELECT agency FROM load_history))
    })) AS outcome
    FROM raw_stops_merge
    UNION ALL
    SELECT 'raw_routes', count(*), unnest(map_entries(MAP {
        'route_id not_null': count(*) - count(route_id),
        'route_id unique': count(route_id) FILTER (copies > 1),
        'agency not_null': count(*) - count(agency),
        'agency accepted': count(*) FILTER (agency NOT IN (SELECT agency FROM load_history)),
        'route_type range': count(*) FILTER (route_type NOT BETWEEN 0 AND 7)
    }))
    FROM (SELECT *, count(*) OVER (PARTITION BY route_id) AS copies FROM raw_routes_merge)
    UNION ALL
    SELECT 'raw_trips', count(*), unnest(map_entries(MAP {
        'trip_id not_null': count(*) - count(trip_id),
        'trip_id unique': count(trip_id) FILTER (copies > 1),
        'route_id not_null': count(*) - count(route_id),
        'route_id reference': count(route_id) - count(*) FILTER (route_id IN (SELECT route_id FROM raw_routes_merge))
    }))
    FROM (SELECT *, count(*) OVER (PARTITION BY trip_id) AS copies FROM raw_trips_merge)
    UNION ALL
    SELECT 'raw_stop_times', count(*), unnest(map_entries(MAP {
        'trip_id not_null': count(*) - count(trip_id),
        'trip_id reference': count(trip_id) - count(*) FILTER (trip_id IN (SELECT trip_id FROM raw_trips_merge)),
        'stop_id not_null': count(*) - count(stop_id),
        'stop_id reference': count(stop_id) - count(*) FILTER (stop_id IN (SELECT stop_id FROM raw_stops_merge)),
        'stop_sequence not_null': count(*) - count(stop_sequence),
        'stop_sequence range': count(*) FILTER (stop_sequence < 0)
    }))
    FROM raw_stop_times_merge
)
SELECT
    table_name, split_part(outcome.key, ' ', 1) AS column_name, split_part(outcome.key, ' ', 2) AS check_name,
    checked_rows, outcome.value AS failed_rows, failed_rows = 0 AS passed
FROM counted
