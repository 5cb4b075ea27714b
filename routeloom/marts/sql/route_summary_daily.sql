-- uses: reliability_metrics, demand_metrics, crowding_metrics, revenue_metrics
WITH reliability_days AS (
    SELECT route_global_id, departure_date, max(route_short_name) AS short_name, avg(avg_headway_minutes) AS headway
    FROM reliability_metrics
    GROUP BY ALL
), demand_days AS (
    SELECT
        route_global_id, departure_date,
        avg(total_departures) AS departures, avg(demand_intensity_score) AS intensity, avg(peak_pct) AS peak
    FROM demand_metrics
    GROUP BY ALL
), crowding_days AS (
    SELECT route_global_id, departure_date, avg(capacity_utilization_score) AS utilization, avg(crowded_pct) AS crowded
    FROM crowding_metrics
    GROUP BY ALL
)
SELECT
    route_global_id, max(short_name) AS route_short_name,
    avg(on_time_pct) AS on_time_pct, avg(avg_delay_seconds) AS avg_delay_seconds,
    avg(reliability_score) AS reliability_score, avg(headway) AS avg_headway_minutes,
    avg(departures) AS avg_daily_departures, avg(intensity) AS demand_intensity, avg(peak) AS peak_pct,
    avg(utilization) AS capacity_utilization, avg(crowded) AS crowded_pct,
    sum(estimated_revenue) AS total_revenue, sum(revenue_loss_delays) AS revenue_loss,
    sum(revenue_opportunity) AS revenue_opportunity,
    max(departure_date) AS last_data_date
FROM reliability_days
LEFT JOIN demand_days USING (route_global_id, departure_date)
LEFT JOIN crowding_days USING (route_global_id, departure_date)
LEFT JOIN revenue_metrics USING (route_global_id, departure_date)
GROUP BY route_global_id
