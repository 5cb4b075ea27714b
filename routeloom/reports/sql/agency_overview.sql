-- uses: raw_routes_merge, route_calls, raw_stops_merge
WITH served AS (
    SELECT DISTINCT c.agency, stop_id, stop_lat, stop_lon, abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AS on_earth
    FROM raw_stops_merge JOIN route_calls c USING (stop_id)
)
SELECT
    agency,
    count(*) AS route_count,
    (SELECT count(*) FROM served WHERE agency = r.agency) AS stop_count,
    (SELECT count(*) FROM route_calls WHERE agency = r.agency) AS departure_count,
    (SELECT avg(stop_lat) FROM served WHERE agency = r.agency AND on_earth) AS center_lat,
    (SELECT avg(stop_lon) FROM served WHERE agency = r.agency AND on_earth) AS center_lon,
    max(loaded_at) AS last_loaded_at
FROM raw_routes_merge r
GROUP BY agency
