-- uses: reliability_metrics
SELECT
    departure_date, departure_hour, count(*) AS route_count,
    avg(on_time_pct) AS avg_on_time_pct, coalesce(avg(avg_delay_seconds), 0) AS avg_delay_seconds
FROM reliability_metrics
WHERE departure_date >= DATE '2025-11-24'
GROUP BY departure_date, departure_hour
