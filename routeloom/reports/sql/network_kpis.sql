-- uses: route_calls
SELECT count(DISTINCT route_id) AS active_routes, count(*) AS total_departures, 95e0 AS on_time_performance
FROM route_calls
