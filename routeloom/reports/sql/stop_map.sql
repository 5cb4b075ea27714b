-- uses: route_calls, raw_stops_merge
SELECT
    stop_id, c.agency, coalesce(nullif(s.stop_name, ''), 'Unknown Stop') AS stop_name, stop_lat, stop_lon,
    count(*) AS departures,
    count(DISTINCT route_id) AS routes_served,
    CASE WHEN departures > 50 THEN '51+' WHEN departures > 10 THEN '11-50' WHEN departures > 1 THEN '2-10' ELSE '1' END
        AS demand_band,
    least(25, greatest(8, sqrt(departures / 10))) AS marker_size
FROM raw_stops_merge s JOIN route_calls c USING (stop_id)
GROUP BY stop_id, c.agency, s.stop_name, stop_lat, stop_lon
