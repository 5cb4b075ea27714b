-- uses: polled_routes
WITH sightings AS (
    SELECT
        *,
        route ->> '$.global_route_id' AS route_id,
        json_extract_string(route, '$.compact_display_short_name.elements[*]') AS elements
    FROM polled_routes
)
SELECT
    route_id,
    coalesce(nullif(array_to_string([one FOR one IN elements IF one <> ''], ' '), ''), route_id) AS route_name,
    if(contains(route_id, ':'), split_part(route_id, ':', 1), 'UNKNOWN') AS agency,
    ingestion_timestamp AS load_timestamp
FROM sightings
WHERE route_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY route_id ORDER BY ingestion_timestamp DESC, ingestion_id DESC, entry_no DESC, route_no DESC
) = 1
