-- uses: scheduled_reports
WITH estimated AS (
    SELECT *, CASE
        WHEN departure_hour IN (7, 8, 9) THEN 0.75
        WHEN departure_hour IN (17, 18, 19) THEN 0.80
        ELSE if(delay_seconds > 300, 0.85, 0.50)
    END::DOUBLE AS occupancy
    FROM scheduled_reports
    WHERE departure_date IS NOT NULL
)
SELECT
    route_global_id, max(route_short_name) AS route_short_name, departure_date, departure_hour,
    count(*) AS total_departures,
    count(*) FILTER (is_real_time) AS realtime_departures,
    avg(occupancy) AS avg_occupancy_ratio,
    median(occupancy) AS median_occupancy_ratio,
    max(occupancy) AS max_occupancy_ratio,
    count(*) FILTER (occupancy >= 0.9) AS crowded_count,
    count(*) FILTER (occupancy >= 0.75) AS near_capacity_count,
    count(*) FILTER (occupancy <= 0.25) AS low_occupancy_count,
    100e0 * crowded_count / count(*) AS crowded_pct,
    100e0 * near_capacity_count / count(*) AS near_capacity_pct,
    100e0 * low_occupancy_count / count(*) AS low_occupancy_pct,
    100 * avg(occupancy) AS capacity_utilization_score,
    100e0 * realtime_departures / count(*) AS realtime_pct,
    max(load_timestamp) AS last_update
FROM estimated
GROUP BY route_global_id, departure_date, departure_hour
