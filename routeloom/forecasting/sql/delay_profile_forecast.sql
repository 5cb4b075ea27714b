-- uses: scheduled_reports
WITH horizon AS (
    SELECT route_id, TIMESTAMP '2025-12-01 18:00:00' + to_hours(unnest(range(24))) AS forecast_time
    FROM (SELECT DISTINCT route_id FROM scheduled_reports WHERE route_id IS NOT NULL)
), history AS (
    SELECT *
    FROM scheduled_reports
    WHERE scheduled_departure_time >= epoch(TIMESTAMP '2025-11-01 18:00:00') AND delay_seconds BETWEEN 1 AND 1800
)
SELECT horizon.route_id, forecast_time, coalesce(avg(delay_seconds) / 60, 0) AS predicted_delay_minutes
FROM horizon LEFT JOIN history ON history.route_id = horizon.route_id AND departure_hour = hour(forecast_time)
GROUP BY ALL
