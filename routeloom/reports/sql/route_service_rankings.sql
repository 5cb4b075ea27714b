-- uses: utilization_distribution
WITH routes AS (
    SELECT
        unnest(['most_stops', 'most_departures', 'most_revenue']) AS report,
        route_short_name, route_long_name, agency, stops, departures, departures * 20 * 2.5e0 AS estimated_revenue
    FROM utilization_distribution
)
SELECT
    report,
    row_number() OVER (
        PARTITION BY report
        ORDER BY if(report = 'most_stops', stops, departures) DESC,
            agency, route_short_name NULLS FIRST, route_long_name NULLS FIRST
    )::INTEGER AS report_rank,
    * EXCLUDE (report)
FROM routes
QUALIFY report_rank <= if(report = 'most_departures', 20, 10)
