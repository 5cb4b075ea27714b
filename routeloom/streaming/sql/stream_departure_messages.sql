-- uses: single_stop_items
WITH messages AS (
    SELECT
        strftime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS event_timestamp,
        stop_id AS global_stop_id,
        coalesce(stop ->> '$.stop_name', 'Unknown') AS stop_name,
        coalesce(route_id, '') AS global_route_id,
        coalesce(route ->> '$.route_short_name', '') AS route_short_name,
        coalesce(route ->> '$.route_long_name', '') AS route_long_name,
        if(contains(route_id, ':'), split_part(route_id, ':', 1), 'Unknown') AS agency,
        stop ->> '$.city_name' AS city,
        scheduled AS scheduled_departure_time,
        departure AS departure_time,
        coalesce((item ->> '$.is_real_time')::BOOLEAN, false) AS is_real_time,
        coalesce(item ->> '$.trip_search_key', '') AS trip_search_key,
        if(is_real_time, nullif(departure, 0) - nullif(scheduled, 0), NULL)::INTEGER AS delay_seconds
    FROM single_stop_items
    WHERE stop_id <> ''
)
SELECT concat_ws('_', global_stop_id, global_route_id, trip_search_key) AS message_key, *
FROM messages
