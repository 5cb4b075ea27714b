-- uses: routes_list, raw_routes_merge, reliability_metrics
SELECT
    l.route_id, l.agency, route_name, r.route_short_name, color, departures, utilization, revenue,
    coalesce(sum(m.total_departures), 0)::BIGINT AS measured_departures,
    coalesce(avg(m.on_time_pct), 100) AS on_time_pct,
    coalesce(avg(m.reliability_score), 100) AS reliability_score
FROM routes_list l
JOIN raw_routes_merge r ON r.route_id IS NOT DISTINCT FROM l.route_id AND r.agency = l.agency
LEFT JOIN reliability_metrics m ON m.route_global_id = l.route_id
GROUP BY ALL
