-- uses: route_calls
SELECT
    route_long_name, route_short_name, agency,
    coalesce(nullif(route_long_name, ''), nullif(route_short_name, ''), 'Unknown') AS route_name,
    count(DISTINCT stop_id) AS stops, count(stop_id) AS departures,
    coalesce(100e0 * stops / nullif(max(stops) OVER (), 0), 0) AS utilization
FROM route_calls
GROUP BY route_long_name, route_short_name, agency
