-- uses: scheduled_reports, reliability_metrics
WITH days AS (
    SELECT
        route_global_id, max(route_short_name) AS route_short_name, departure_date,
        count(*) AS departure_count, count(*) * 62.5e0 AS revenue, max(load_timestamp) AS last_update
    FROM scheduled_reports
    WHERE departure_date IS NOT NULL
    GROUP BY ALL
), quality AS (
    SELECT
        route_global_id, departure_date,
        avg(on_time_pct) AS on_time, avg(avg_delay_seconds) AS delay, avg(reliability_score) AS score
    FROM reliability_metrics
    GROUP BY ALL
), effects AS (
    SELECT
        *,
        if(delay > 0, revenue * least(0.20, 0.03 * delay / 300), 0) AS loss,
        if(on_time < 95, revenue * 0.08 * (95 - on_time) / 100, 0) AS gain
    FROM days LEFT JOIN quality USING (route_global_id, departure_date)
)
SELECT
    route_global_id, route_short_name, departure_date, departure_count,
    departure_count * 25 AS estimated_ridership, 2.5e0 AS avg_fare, revenue AS estimated_revenue,
    on_time AS on_time_pct, delay AS avg_delay_seconds, score AS reliability_score,
    revenue - loss AS revenue_after_delays, loss AS revenue_loss_delays,
    revenue + gain AS potential_revenue_95_pct, gain AS revenue_opportunity,
    revenue / departure_count AS revenue_per_departure, last_update
FROM effects
