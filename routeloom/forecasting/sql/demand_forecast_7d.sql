-- uses: route_performance
-- A level history forecasts its own level, with no uncertainty.
SELECT
    route_id, coalesce(route_short_name, route_id) AS route_short_name, agency,
    DATE '2025-12-01' + unnest(range(7))::INTEGER AS forecast_date,
    total_departures AS predicted_departures, total_departures AS lower_bound, total_departures AS upper_bound
FROM route_performance
WHERE total_departures > 0
