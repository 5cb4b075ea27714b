-- uses: served_routes
WITH labelled AS (
    SELECT
        agency, coalesce(nullif(route_short_name, ''), route_long_name) AS label,
        100e0 * count(*) FILTER (delay_seconds <= 0) / count(*) AS punctual
    FROM landing_departures
    WHERE delay_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT
    route_id, r.agency, route_name, departures, stops, trips, utilization,
    (
        least(100, 50 * departures / avg(departures) OVER ())
        + least(100, coalesce(50 * stops / nullif(avg(stops) OVER (), 0), 50))
    ) / 2 AS reliability,
    coalesce(by_short.punctual, by_long.punctual, 95) AS on_time,
    CASE WHEN on_time < 75 THEN 'critical' WHEN on_time < 90 OR reliability < 80 THEN 'warning' ELSE 'healthy' END
        AS status
FROM served_routes r
LEFT JOIN labelled by_short ON by_short.agency = r.agency AND by_short.label = route_short_name
LEFT JOIN labelled by_long ON by_long.agency = r.agency AND by_long.label = route_long_name
