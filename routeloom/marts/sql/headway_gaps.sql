-- uses: scheduled_reports
SELECT
    id, stop_id, route_id, departure_date, departure_hour,
    actual_departure_time - lag(actual_departure_time) OVER in_order AS headway_seconds
FROM scheduled_reports
WHERE scheduled_departure_time IS NOT NULL AND actual_departure_time IS NOT NULL
WINDOW in_order AS (PARTITION BY stop_id, route_id ORDER BY actual_departure_time, id)
QUALIFY headway_seconds BETWEEN 60 AND 7200
