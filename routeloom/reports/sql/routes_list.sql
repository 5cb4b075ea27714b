-- uses: raw_routes_merge, served_routes
SELECT
    route_id,
    agency,
    coalesce(nullif(r.route_long_name, ''), nullif(r.route_short_name, ''), 'Unknown') AS route_name,
    '#' || coalesce(nullif(route_color, ''), '3FB950') AS color,
    coalesce(s.departures, 0) AS departures,
    if(stops > 0, stops / 10, 60) AS utilization,
    coalesce(s.departures, 0) * 20 * 2.5e0 AS revenue
FROM raw_routes_merge r LEFT JOIN served_routes s USING (route_id, agency)
