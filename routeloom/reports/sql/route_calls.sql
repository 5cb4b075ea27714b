-- uses: raw_routes_merge, raw_trips_merge, raw_stop_times_merge
-- Every stop time under each route that has its trip's route id.
SELECT route_id, r.agency, route_short_name, route_long_name, trip_id, stop_id, departure_time
FROM raw_stop_times_merge JOIN raw_trips_merge USING (trip_id) JOIN raw_routes_merge r USING (route_id)
