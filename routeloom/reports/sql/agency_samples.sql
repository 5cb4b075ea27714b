-- uses: raw_routes_merge, raw_stops_merge, raw_stop_times_merge
WITH items AS (
    SELECT agency, 'stop_time' AS kind, trip_id AS item_id, departure_time AS detail, stop_sequence, stop_id
    FROM raw_stop_times_merge
    UNION ALL SELECT agency, 'route', route_id, route_long_name, NULL, NULL FROM raw_routes_merge
    UNION ALL SELECT agency, 'stop', stop_id, stop_name, NULL, NULL FROM raw_stops_merge
)
SELECT
    agency, kind,
    row_number() OVER (PARTITION BY agency, kind ORDER BY item_id, stop_sequence, stop_id)::INTEGER AS sample_no,
    item_id, detail
FROM items
QUALIFY sample_no <= 5
