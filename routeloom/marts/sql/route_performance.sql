-- uses: live_route_punctuality, route_departures
SELECT
    route_id, agency, r.route_short_name, r.route_long_name,
    count(DISTINCT trip_id) AS total_trips,
    count(DISTINCT stop_id) AS total_stops,
    count(stop_sequence) AS total_departures,
    streaming_departures, avg_delay_seconds, on_time_performance
FROM live_route_punctuality r LEFT JOIN route_departures USING (route_id, agency)
GROUP BY ALL
