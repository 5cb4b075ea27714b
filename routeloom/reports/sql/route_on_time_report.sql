-- uses: named_route_delays
SELECT
    route_short_name, route_long_name, agency, total_departures, on_time_count,
    100e0 * on_time_count / total_departures AS on_time_pct,
    mean_lateness AS avg_delay_seconds,
    CASE WHEN on_time_pct < 75 THEN 'critical' WHEN on_time_pct < 90 THEN 'warning' ELSE 'good' END AS on_time_band,
    CASE WHEN mean_lateness > 600 THEN 'critical' WHEN mean_lateness > 300 THEN 'warning' ELSE 'good' END AS delay_band
FROM named_route_delays
