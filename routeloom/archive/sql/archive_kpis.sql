-- uses: archive_departures_load, archive_routes_load
WITH agencies AS (SELECT agency FROM archive_departures_load UNION SELECT agency FROM archive_routes_load)
SELECT
    a.agency,
    (SELECT count(*) FROM archive_routes_load r WHERE r.agency = a.agency) AS active_routes,
    count(departure_id) AS total_departures,
    coalesce(100e0 * count(*) FILTER (abs(delay_seconds) <= 300) / nullif(count(delay_seconds), 0), 100) AS on_time_pct,
    coalesce(avg(delay_seconds) FILTER (delay_seconds BETWEEN 0 AND 1800) / 60, 0) AS avg_delay_minutes
FROM agencies a LEFT JOIN archive_departures_load USING (agency)
GROUP BY a.agency
