-- uses: archive_departures_load, archive_routes_load
WITH observed AS (
    SELECT
        route_id, count(*) AS departures, avg(delay_seconds) AS mean_delay,
        count(*) FILTER (abs(delay_seconds) <= 300) AS punctual
    FROM archive_departures_load
    GROUP BY route_id
)
SELECT
    route_id, route_name, agency,
    coalesce(departures, 0) AS total_departures,
    if(mean_delay IS NULL, 100, 100e0 * punctual / departures) AS on_time_pct,
    least(100, greatest(0, 100 - coalesce(mean_delay, 0) / 3)) AS reliability,
    coalesce(100e0 * departures / (SELECT max(departures) FROM observed), 0) AS utilization,
    CASE WHEN on_time_pct >= 90 THEN 'healthy' WHEN on_time_pct >= 75 THEN 'warning' ELSE 'critical' END AS status
FROM archive_routes_load LEFT JOIN observed USING (route_id)
