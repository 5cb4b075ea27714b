-- uses: reliability_metrics, demand_metrics, crowding_metrics, revenue_metrics
SELECT
    route_global_id, max(h.route_short_name) AS route_short_name,
    avg(h.on_time_pct) AS on_time_pct, avg(h.avg_delay_seconds) AS avg_delay_seconds,
    avg(h.reliability_score) AS reliability_score, avg(avg_headway_minutes) AS avg_headway_minutes,
    avg(s.total_departures) AS avg_daily_departures, avg(demand_intensity_score) AS demand_intensity,
    avg(peak_pct) AS peak_pct,
    avg(capacity_utilization_score) AS capacity_utilization, avg(crowded_pct) AS crowded_pct,
    coalesce(sum(estimated_revenue), 0) AS total_revenue, coalesce(sum(revenue_loss_delays), 0) AS revenue_loss,
    coalesce(sum(revenue_opportunity), 0) AS revenue_opportunity,
    max(departure_date) AS last_data_date
FROM reliability_metrics h
LEFT JOIN demand_metrics s USING (route_global_id, departure_date)
LEFT JOIN crowding_metrics USING (route_global_id, departure_date)
LEFT JOIN revenue_metrics USING (route_global_id, departure_date)
GROUP BY route_global_id
