-- uses: landing_row_counts, route_performance, route_summary, demand_baseline_forecast, delay_baseline_forecast
SELECT *, if(row_count > 0, 'ok', 'empty') AS status
FROM (
    SELECT 'LANDING' AS layer, * FROM landing_row_counts
    UNION ALL SELECT 'RAW', 'raw_stops', count(*) FROM raw_stops_merge
    UNION ALL SELECT 'RAW', 'raw_routes', count(*) FROM raw_routes_merge
    UNION ALL SELECT 'RAW', 'raw_trips', count(*) FROM raw_trips_merge
    UNION ALL SELECT 'RAW', 'raw_stop_times', count(*) FROM raw_stop_times_merge
    UNION ALL SELECT 'RAW', 'raw_departures', count(*) FROM raw_departures_merge
    UNION ALL SELECT 'TRANSFORM', 'route_departures', count(*) FROM route_departures
    UNION ALL SELECT 'ANALYTICS', 'reliability_metrics', count(*) FROM reliability_metrics
    UNION ALL SELECT 'ANALYTICS', 'demand_metrics', count(*) FROM demand_metrics
    UNION ALL SELECT 'ANALYTICS', 'crowding_metrics', count(*) FROM crowding_metrics
    UNION ALL SELECT 'ANALYTICS', 'revenue_metrics', count(*) FROM revenue_metrics
    UNION ALL SELECT 'ANALYTICS', 'route_performance', count(*) FROM route_performance
    UNION ALL SELECT 'ANALYTICS', 'decision_support', count(*) FROM route_summary
    UNION ALL SELECT 'ML', 'demand_baseline_forecast', count(*) FROM demand_baseline_forecast
    UNION ALL SELECT 'ML', 'delay_baseline_forecast', count(*) FROM delay_baseline_forecast
)
