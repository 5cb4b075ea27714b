-- uses: demand_forecast_7d
SELECT *, 'route_performance' AS basis, TIMESTAMP '2025-12-01 18:00:00' AS generated_at
FROM demand_forecast_7d
WHERE forecast_date <= DATE '2025-12-03'
