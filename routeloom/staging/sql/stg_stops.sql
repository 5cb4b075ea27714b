-- uses: nearby_stops
SELECT
    md5(stop_id || '|' || strftime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S.%g')) AS stop_key,
    stop_id AS stop_global_id,
    stop ->> '$.stop_name' AS stop_name,
    stop ->> '$.stop_code' AS stop_code,
    (stop ->> '$.stop_lat')::DOUBLE AS stop_lat,
    (stop ->> '$.stop_lon')::DOUBLE AS stop_lon,
    (stop ->> '$.route_type')::INTEGER AS route_type,
    coalesce(MAP {
        0: 'Tram/Streetcar', 1: 'Subway/Metro', 2: 'Rail', 3: 'Bus', 4: 'Ferry', 5: 'Cable Tram',
        6: 'Aerial Lift', 7: 'Funicular', 11: 'Trolleybus', 12: 'Monorail'
    }[route_type], 'Other') AS route_type_name,
    (stop ->> '$.location_type')::INTEGER AS location_type,
    coalesce(MAP {
        0: 'Stop/Platform', 1: 'Station', 2: 'Entrance/Exit', 3: 'Generic Node', 4: 'Boarding Area'
    }[location_type], 'Unknown') AS location_type_name,
    coalesce(
        stop ->> '$.parent_station.global_stop_id', stop ->> '$.parent_station_global_stop_id'
    ) AS parent_station_id,
    stop ->> '$.parent_station.station_name' AS parent_station_name,
    (stop ->> '$.wheelchair_boarding')::INTEGER AS wheelchair_boarding,
    coalesce(
        MAP {0: 'No Information', 1: 'Accessible', 2: 'Not Accessible'}[wheelchair_boarding], 'Unknown'
    ) AS wheelchair_status,
    (stop ->> '$.distance')::INTEGER AS distance_meters,
    stop ->> '$.raw_stop_id' AS raw_stop_id,
    stop ->> '$.rt_stop_id' AS rt_stop_id,
    stop ->> '$.city_name' AS city_name,
    coalesce((location ->> '$.lat')::DOUBLE, 0) AS query_lat,
    coalesce((location ->> '$.lon')::DOUBLE, 0) AS query_lon,
    ingestion_id,
    ingestion_timestamp,
    source_file
FROM nearby_stops
WHERE stop_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stop_key ORDER BY ingestion_id DESC, stop_no DESC) = 1
