-- uses: raw_stop_times_merge, raw_routes_merge, raw_stops_merge, raw_trips_merge
SELECT
    c.trip_id, c.stop_id, arrival_time, departure_time, stop_sequence,
    r.route_id, route_short_name, route_long_name, route_type, r.agency,
    stop_name, stop_lat, stop_lon, service_id, trip_headsign, service_date, c.loaded_at
FROM raw_stop_times_merge c
LEFT JOIN raw_stops_merge s USING (stop_id, agency)
LEFT JOIN raw_trips_merge t USING (trip_id, agency)
LEFT JOIN raw_routes_merge r ON r.agency = c.agency
