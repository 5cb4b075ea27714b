-- uses: reliability_metrics, revenue_metrics
SELECT
    coalesce(avg(on_time_pct), 0) AS on_time_pct,
    (SELECT coalesce(sum(estimated_revenue), 0) FROM revenue_metrics) AS total_revenue,
    count(DISTINCT route_global_id) AS route_count
FROM reliability_metrics
