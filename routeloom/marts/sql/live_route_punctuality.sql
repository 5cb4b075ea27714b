-- uses: raw_routes_merge, raw_departures_merge
-- Every route with the figures of its real-time reports.
SELECT
    r.route_id, r.agency, r.route_short_name, r.route_long_name,
    count(d.id) AS streaming_departures,
    coalesce(avg(delay_seconds) FILTER (delay_seconds > 0), 0) AS avg_delay_seconds,
    coalesce(100e0 * count(*) FILTER (delay_seconds BETWEEN -300 AND 300) / nullif(count(d.id), 0), 100)
        AS on_time_performance
FROM raw_routes_merge r
LEFT JOIN (SELECT * FROM raw_departures_merge WHERE is_real_time) d
    ON d.route_id = r.route_id AND coalesce(d.agency, 'UNKNOWN') = r.agency
GROUP BY ALL
