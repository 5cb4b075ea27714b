-- uses: polled_entries
SELECT * EXCLUDE (routes), unnest(routes) AS route, generate_subscripts(routes, 1) AS route_no
FROM polled_entries
