-- uses: nearby_stops
SELECT
    stop_id,
    coalesce(stop ->> '$.stop_name', '') AS stop_name,
    (stop ->> '$.stop_lat')::DOUBLE AS stop_lat,
    (stop ->> '$.stop_lon')::DOUBLE AS stop_lon,
    coalesce((stop ->> '$.route_type')::INTEGER, -1) AS route_type,
    coalesce((stop ->> '$.wheelchair_boarding')::INTEGER, 0) AS wheelchair_boarding,
    stop ->> '$.parent_station_global_stop_id' AS parent_station_id,
    if(contains(stop_id, ':'), split_part(stop_id, ':', 1), 'UNKNOWN') AS agency,
    stop ->> '$.city_name' AS city
FROM nearby_stops
WHERE stop_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY stop_id ORDER BY ingestion_timestamp DESC, ingestion_id DESC, stop_no DESC
) = 1
