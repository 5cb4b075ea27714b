-- uses: stg_departures, stg_stops
WITH counted AS (
    SELECT 'stg_departures' AS table_name, count(*) AS checked_rows, unnest(map_entries(MAP {
        'stop_global_id not_null': count(*) - count(stop_global_id),
        'route_global_id not_null': count(*) - count(route_global_id),
        'departure_time not_null': count(*) - count(departure_time),
        'delay_status accepted':
            count(*) FILTER (delay_status NOT IN ('EARLY', 'ON_TIME', 'LATE', 'VERY_LATE', 'UNKNOWN'))
    })) AS outcome
    FROM stg_departures
    UNION ALL
    SELECT 'stg_stops', count(*), unnest(map_entries(MAP {
        'stop_lat range': count(*) - count(*) FILTER (stop_lat BETWEEN -90 AND 90),
        'stop_lon range': count(*) - count(*) FILTER (stop_lon BETWEEN -180 AND 180)
    }))
    FROM stg_stops
)
SELECT
    table_name, split_part(outcome.key, ' ', 1) AS column_name, split_part(outcome.key, ' ', 2) AS check_name,
    checked_rows, outcome.value AS failed_rows,
    failed_rows = 0 AND (checked_rows > 0 OR check_name = 'accepted') AS passed
FROM counted
