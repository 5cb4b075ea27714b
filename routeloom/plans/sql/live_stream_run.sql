-- uses: landed_reports, stream_departure_messages
WITH landed AS (
    SELECT * FROM landed_reports
    UNION ALL BY NAME
    SELECT
        md5(concat_ws('_', global_stop_id, global_route_id, trip_search_key, event_timestamp)) AS id,
        * EXCLUDE (message_key),
        event_timestamp::TIMESTAMP AS consumed_at
    FROM stream_departure_messages
)
SELECT * RENAME (
    global_stop_id AS stop_id, global_route_id AS route_id,
    departure_time AS actual_departure_time, consumed_at AS load_timestamp
)
FROM landed
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY consumed_at DESC, event_timestamp DESC, global_stop_id DESC, stop_name DESC, global_route_id DESC,
        route_short_name DESC, route_long_name DESC, agency DESC, city DESC, scheduled_departure_time DESC,
        departure_time DESC, is_real_time DESC, trip_search_key DESC, delay_seconds DESC
) = 1
