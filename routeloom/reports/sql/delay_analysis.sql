-- uses: named_route_delays
SELECT
    row_number() OVER (
        ORDER BY delayed_count DESC, mean_lateness DESC,
            agency NULLS FIRST, route_short_name NULLS FIRST, route_long_name NULLS FIRST
    )::INTEGER AS report_rank,
    route_short_name, route_long_name, agency,
    coalesce(nullif(route_long_name, ''), nullif(route_short_name, ''), 'Unknown') AS route_name,
    total_departures, delayed_count, on_time_count,
    100e0 * delayed_count / total_departures AS delay_pct,
    100e0 * on_time_count / total_departures AS on_time_pct,
    coalesce(mean_lateness, 0) / 60 AS avg_delay_minutes,
    max_delay / 60 AS max_delay_minutes
FROM named_route_delays
WHERE total_departures > 5
QUALIFY report_rank <= 15
