-- uses: scheduled_reports
WITH history AS (
    SELECT * FROM scheduled_reports WHERE scheduled_departure_time >= epoch(TIMESTAMP '2025-11-01 18:00:00')
)
SELECT
    forecast_time,
    count(id) AS history_count,
    coalesce(nullif(count(id), 0), 50) * if(hour(forecast_time) IN (7, 8, 9, 17, 18, 19), 13, 8) // 10
        AS predicted_departures
FROM (SELECT TIMESTAMP '2025-12-01 18:00:00' + to_hours(unnest(range(24))) AS forecast_time)
LEFT JOIN history ON departure_hour = hour(forecast_time) AND dayofweek(departure_date) = dayofweek(forecast_time)
GROUP BY forecast_time
