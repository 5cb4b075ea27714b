-- uses: raw_departures_merge
WITH counted AS (
    SELECT 'raw_departures' AS table_name, count(*) AS checked_rows, unnest(map_entries(MAP {
        'stop_id not_null': count(*) - count(stop_id),
        'route_id not_null': count(*) - count(route_id),
        'agency not_null': count(*) - count(agency),
        'is_real_time not_null': count(*) - count(is_real_time),
        'load_timestamp not_null': count(*) - count(load_timestamp),
        'agency accepted': count(agency) FILTER (agency NOT IN (SELECT agency FROM load_history)),
        'delay_seconds range': count(*) FILTER (delay_seconds NOT BETWEEN -3600 AND 3600)
    })) AS outcome
    FROM raw_departures_merge
)
SELECT
    table_name, split_part(outcome.key, ' ', 1) AS column_name, split_part(outcome.key, ' ', 2) AS check_name,
    checked_rows, outcome.value AS failed_rows, failed_rows = 0 AS passed
FROM counted
