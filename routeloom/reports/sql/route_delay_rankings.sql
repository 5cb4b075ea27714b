-- uses: named_route_delays
WITH lists AS (
    SELECT 'late_only' AS report, *, delayed_count AS departures, mean_lateness AS avg_delay_seconds
    FROM named_route_delays
    WHERE delayed_count > 0
    UNION ALL
    SELECT 'all_reports', *, total_departures, mean_delay FROM named_route_delays
)
SELECT
    report,
    row_number() OVER (
        PARTITION BY report
        ORDER BY avg_delay_seconds DESC, agency NULLS FIRST, route_short_name NULLS FIRST, route_long_name NULLS FIRST
    )::INTEGER AS report_rank,
    route_short_name, route_long_name, agency, departures, avg_delay_seconds
FROM lists
QUALIFY report_rank <= 10
