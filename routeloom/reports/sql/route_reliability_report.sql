-- uses: raw_routes_merge, reliability_metrics
WITH measured AS (
    SELECT
        route_id, agency, r.route_short_name, route_long_name,
        coalesce(avg(m.reliability_score), 0) AS reliability_score,
        coalesce(avg(m.on_time_pct), 0) AS on_time_pct,
        coalesce(avg(avg_delay_seconds), 0) / 60 AS avg_delay_minutes
    FROM raw_routes_merge r LEFT JOIN reliability_metrics m ON route_global_id = route_id
    GROUP BY ALL
)
SELECT
    * EXCLUDE (score),
    CASE WHEN score < 75 THEN 'critical' WHEN score < 90 THEN 'warning' ELSE 'good' END AS severity,
    row_number() OVER (ORDER BY score, route_short_name, agency, route_id) <= 50 AS in_lowest_50
FROM (SELECT *, round(reliability_score, 6) AS score FROM measured)
