-- uses: raw_routes_merge, served_routes
SELECT
    agency,
    coalesce(
        MAP {
            0: 'Tram/Streetcar', 1: 'Subway/Metro', 2: 'Rail', 3: 'Bus', 4: 'Ferry', 5: 'Cable Tram',
            6: 'Aerial Lift', 7: 'Funicular', 11: 'Trolleybus', 12: 'Monorail'
        }[r.route_type],
        'Type ' || r.route_type,
        'Unknown'
    ) AS mode,
    count(*) AS routes,
    coalesce(sum(s.departures), 0)::BIGINT AS departures
FROM raw_routes_merge r LEFT JOIN served_routes s USING (route_id, agency)
GROUP BY ALL
