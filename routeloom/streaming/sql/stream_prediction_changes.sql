-- uses: single_stop_items
WITH items AS (
    SELECT *, coalesce(route_id, 'None') AS route_text, coalesce(scheduled::VARCHAR, 'None') AS scheduled_text
    FROM single_stop_items
    WHERE stop_id <> ''
)
SELECT
    md5(concat_ws('_', stop_id, route_text, scheduled_text)) AS id,
    ingestion_id,
    coalesce(
        nullif(item ->> '$.trip_search_key', ''),
        nullif(item ->> '$.rt_trip_id', ''),
        concat_ws('|', stop_id, route_text, coalesce(itinerary ->> '$.direction_id', 'None'), scheduled_text)
    ) AS trip_key,
    stop_id AS global_stop_id,
    route_id AS global_route_id,
    CASE
        WHEN contains(stop_id, ':') THEN upper(split_part(stop_id, ':', 1))
        WHEN contains(route_id, ':') THEN upper(split_part(route_id, ':', 1))
        ELSE 'Unknown'
    END AS agency,
    scheduled AS scheduled_departure_time,
    departure AS departure_time,
    coalesce((item ->> '$.is_real_time')::BOOLEAN, false) AS is_real_time,
    if(is_real_time, nullif(departure, 0) - nullif(scheduled, 0), NULL)::INTEGER AS delay_seconds
FROM items
QUALIFY departure IS DISTINCT FROM lag(departure) OVER (
    PARTITION BY trip_key ORDER BY ingestion_timestamp, ingestion_id, place
)
