-- uses: route_health
SELECT
    agency,
    count(*) AS route_count,
    count(*) FILTER (status = 'healthy') AS healthy_routes,
    count(*) FILTER (status = 'warning') AS warning_routes,
    count(*) FILTER (status = 'critical') AS critical_routes,
    avg(utilization) AS avg_utilization,
    avg(reliability) AS avg_reliability,
    avg(on_time) AS avg_on_time,
    sum(departures)::BIGINT AS total_departures,
    (SELECT avg(on_time) FROM route_health) AS network_on_time
FROM route_health
GROUP BY agency
