-- uses: route_calls
SELECT
    route_id, agency, route_short_name, route_long_name,
    coalesce(nullif(route_long_name, ''), nullif(route_short_name, ''), route_id) AS route_name,
    count(*) AS departures, count(DISTINCT stop_id) AS stops, count(DISTINCT trip_id) AS trips,
    coalesce(100e0 * stops / nullif(max(stops) OVER (), 0), 0) AS utilization
FROM route_calls
GROUP BY route_id, agency, route_short_name, route_long_name
