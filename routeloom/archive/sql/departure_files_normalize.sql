-- uses: polled_entries
WITH counted AS (
    SELECT *, [
        [
            len([item FOR item IN json_extract(itinerary, '$.schedule_items[*]') IF json_type(item) = 'OBJECT'])
            FOR itinerary IN json_extract(route, '$.itineraries[*]') IF json_type(itinerary) = 'OBJECT'
        ]
        FOR route IN routes
    ] AS items
    FROM polled_entries
)
SELECT
    ingestion_id, shape, stop_id, stop_name,
    len(routes)::INTEGER AS route_count,
    coalesce(list_sum(flatten(items)), 0)::INTEGER AS departure_count,
    coalesce(list_sum([counts[1] FOR counts IN items]), 0)::INTEGER AS first_itinerary_count
FROM counted
