-- uses: polled_routes
WITH itineraries AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS itinerary, generate_subscripts(elements, 1) AS itinerary_no
    FROM (SELECT *, json_extract(route, '$.itineraries[*]') AS elements FROM polled_routes)
), items AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS item, generate_subscripts(elements, 1) AS item_no
    FROM (SELECT *, json_extract(itinerary, '$.schedule_items[*]') AS elements FROM itineraries)
), sightings AS (
    SELECT
        *,
        coalesce(route ->> '$.global_route_id', '') AS route_id,
        coalesce(item ->> '$.rt_trip_id', item ->> '$.trip_search_key', '') AS trip_id,
        (item ->> '$.scheduled_departure_time')::BIGINT AS scheduled,
        (item ->> '$.departure_time')::BIGINT AS departure,
        if(route_id = '', stop_id, route_id) AS prefixed_id
    FROM items
    WHERE json_type(item) = 'OBJECT'
)
SELECT
    concat_ws('_', stop_id, route_id, trip_id, coalesce(scheduled::VARCHAR, 'None')) AS departure_id,
    stop_id,
    route_id,
    trip_id,
    scheduled AS scheduled_departure_time,
    (item ->> '$.scheduled_arrival_time')::BIGINT AS scheduled_arrival_time,
    departure AS actual_departure_time,
    (item ->> '$.arrival_time')::BIGINT AS actual_arrival_time,
    coalesce((item ->> '$.is_real_time')::BOOLEAN, false) AS is_real_time,
    coalesce((item ->> '$.is_cancelled')::BOOLEAN, false) AS is_cancelled,
    nullif(departure, 0) - nullif(scheduled, 0) AS delay_seconds,
    coalesce((itinerary ->> '$.direction_id')::INTEGER, -1) AS direction_id,
    coalesce(itinerary ->> '$.direction_headsign', '') AS direction_headsign,
    if(contains(prefixed_id, ':'), split_part(prefixed_id, ':', 1), 'UNKNOWN') AS agency,
    city
FROM sightings
QUALIFY row_number() OVER (
    PARTITION BY departure_id
    ORDER BY ingestion_timestamp DESC, ingestion_id DESC, [entry_no, route_no, itinerary_no, item_no] DESC
) = 1
