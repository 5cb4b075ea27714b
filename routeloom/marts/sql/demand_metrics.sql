-- uses: scheduled_reports, raw_stops_merge, raw_routes_merge
WITH reports AS (
    SELECT *, count(*) OVER (PARTITION BY stop_id, route_id, departure_date, departure_hour) AS in_same_hour
    FROM scheduled_reports
    WHERE stop_id IS NOT NULL AND route_id IS NOT NULL
), days AS (
    SELECT
        stop_id, route_id, departure_date,
        max(stop_name) AS stop_name, max(route_short_name) AS route_short_name, max(load_timestamp) AS last_update,
        count(*) AS total,
        count(*) FILTER (departure_hour BETWEEN 7 AND 9) AS am_peak,
        count(*) FILTER (departure_hour BETWEEN 10 AND 15) AS midday,
        count(*) FILTER (departure_hour BETWEEN 16 AND 19) AS pm_peak,
        count(*) FILTER (departure_hour BETWEEN 20 AND 23) AS evening,
        count(DISTINCT coalesce(departure_hour, -1)) AS served_hours,
        max(in_same_hour) AS busiest_hour
    FROM reports
    GROUP BY ALL
), routes AS (
    SELECT * FROM raw_routes_merge QUALIFY agency = min(agency) OVER (PARTITION BY route_id)
)
SELECT
    stop_id AS stop_global_id, days.stop_name, stop_lat, stop_lon, location_type, parent_station,
    route_id AS route_global_id, days.route_short_name, route_long_name, routes.agency, route_type,
    departure_date,
    dayofweek(departure_date)::INTEGER AS departure_day_of_week,
    strftime(departure_date, '%a') AS departure_day_name,
    total AS total_departures,
    am_peak AS am_peak_departures,
    pm_peak AS pm_peak_departures,
    midday AS midday_departures,
    evening AS evening_departures,
    total - am_peak - pm_peak - midday - evening AS overnight_departures,
    total / served_hours AS avg_hourly_departures,
    busiest_hour AS max_hourly_departures,
    100e0 * (am_peak + pm_peak) / total AS peak_pct,
    greatest(10, 20 * len([step FOR step IN [5, 10, 20, 50, 100] IF total >= step]))::INTEGER AS demand_intensity_score,
    last_update
FROM days LEFT JOIN raw_stops_merge USING (stop_id) LEFT JOIN routes USING (route_id)
