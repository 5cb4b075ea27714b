-- uses: raw_stop_times_merge, raw_routes_merge, raw_stops_merge, raw_trips_merge
SELECT
    trip_id, stop_id, arrival_time, departure_time, stop_sequence,
    route_id, route_short_name, route_long_name, route_type, agency,
    stop_name, stop_lat, stop_lon, service_id, trip_headsign, service_date, c.loaded_at
FROM raw_stop_times_merge c
JOIN raw_trips_merge USING (trip_id, agency)
JOIN raw_routes_merge USING (route_id, agency)
LEFT JOIN raw_stops_merge USING (stop_id, agency)
