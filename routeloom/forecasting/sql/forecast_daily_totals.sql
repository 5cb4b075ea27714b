-- uses: demand_forecast_7d
WITH days AS (
    SELECT agency, forecast_date, count(*) AS route_count, sum(predicted_departures)::BIGINT AS predicted_departures
    FROM demand_forecast_7d
    WHERE forecast_date <= DATE '2025-12-03'
    GROUP BY ALL
)
SELECT
    *,
    (sum(predicted_departures) OVER (PARTITION BY agency))::BIGINT AS horizon_total,
    row_number() OVER (PARTITION BY agency ORDER BY predicted_departures DESC, forecast_date) = 1 AS is_peak,
    least(predicted_departures / 2, 100) AS crowding_pct
FROM days
