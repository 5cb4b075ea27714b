-- uses: single_stop_items
WITH items AS (
    SELECT
        *,
        (item ->> '$.arrival_time')::BIGINT AS arrival,
        (item ->> '$.scheduled_arrival_time')::BIGINT AS scheduled_arrival,
        epoch_ms(departure * 1000) AS departs_at
    FROM single_stop_items
    WHERE departure IS NOT NULL AND stop_id IS NOT NULL AND route_id IS NOT NULL
)
SELECT
    md5(concat_ws(
        '|', stop_id, route_id, coalesce(item ->> '$.trip_id', ''), departure,
        strftime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S.%g')
    )) AS departure_key,
    ingestion_id,
    ingestion_timestamp,
    source_file,
    stop_id AS stop_global_id,
    stop ->> '$.stop_name' AS stop_name,
    (stop ->> '$.stop_lat')::DOUBLE AS stop_lat,
    (stop ->> '$.stop_lon')::DOUBLE AS stop_lon,
    stop ->> '$.parent_station.station_name' AS parent_station_name,
    (stop ->> '$.route_type')::INTEGER AS route_type,
    route_id AS route_global_id,
    route ->> '$.route_long_name' AS route_long_name,
    route ->> '$.route_short_name' AS route_short_name,
    route ->> '$.route_color' AS route_color,
    route ->> '$.mode' AS mode,
    itinerary ->> '$.direction_headsign' AS direction_headsign,
    (itinerary ->> '$.direction_id')::INTEGER AS direction_id,
    itinerary ->> '$.headsign' AS headsign,
    epoch_ms(arrival * 1000) AS arrival_time,
    departs_at AS departure_time,
    epoch_ms(scheduled_arrival * 1000) AS scheduled_arrival_time,
    epoch_ms(scheduled * 1000) AS scheduled_departure_time,
    coalesce(departure - scheduled, arrival - scheduled_arrival) AS delay_seconds,
    CASE
        WHEN scheduled IS NULL THEN 'UNKNOWN'
        WHEN departure - scheduled < -60 THEN 'EARLY'
        WHEN departure - scheduled <= 300 THEN 'ON_TIME'
        WHEN departure - scheduled <= 600 THEN 'LATE'
        ELSE 'VERY_LATE'
    END AS delay_status,
    item ->> '$.trip_id' AS trip_id,
    item ->> '$.trip_search_key' AS trip_search_key,
    item ->> '$.rt_trip_id' AS rt_trip_id,
    (item ->> '$.is_cancelled')::BOOLEAN AS is_cancelled,
    (item ->> '$.is_real_time')::BOOLEAN AS is_real_time,
    item ->> '$.occupancy_status' AS occupancy_status,
    (item ->> '$.bikes_allowed')::BOOLEAN AS bikes_allowed,
    departs_at::DATE AS departure_date,
    hour(departs_at)::INTEGER AS departure_hour,
    dayofweek(departs_at)::INTEGER AS departure_day_of_week,
    strftime(departs_at, '%a') AS departure_day_name
FROM items
QUALIFY row_number() OVER (PARTITION BY departure_key ORDER BY ingestion_id DESC, place DESC) = 1
