-- uses: single_stop_routes
-- Every schedule item of the files that describe a single stop, with its place in the file.
WITH itineraries AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS itinerary, generate_subscripts(elements, 1) AS itinerary_no
    FROM (SELECT *, json_extract(route, '$.itineraries[*]') AS elements FROM single_stop_routes)
), items AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS item, generate_subscripts(elements, 1) AS item_no
    FROM (SELECT *, json_extract(itinerary, '$.schedule_items[*]') AS elements FROM itineraries)
)
SELECT
    *,
    [route_no, itinerary_no, item_no] AS place,
    stop ->> '$.global_stop_id' AS stop_id,
    route ->> '$.global_route_id' AS route_id,
    (item ->> '$.departure_time')::BIGINT AS departure,
    (item ->> '$.scheduled_departure_time')::BIGINT AS scheduled
FROM items
WHERE json_type(item) = 'OBJECT'
