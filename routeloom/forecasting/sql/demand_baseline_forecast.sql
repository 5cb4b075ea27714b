-- uses: raw_stop_times_merge, raw_trips_merge, raw_routes_merge
SELECT route_id, route_short_name, r.agency, c.loaded_at::DATE AS forecast_date, count(*) AS predicted_departures
FROM raw_stop_times_merge c JOIN raw_trips_merge t USING (trip_id) LEFT JOIN raw_routes_merge r USING (route_id)
WHERE c.loaded_at >= DATE '2025-09-02' AND t.route_id IS NOT NULL
GROUP BY ALL
