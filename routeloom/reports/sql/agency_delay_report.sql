-- uses: landed_reports
SELECT
    agency,
    count(*) AS total_departures,
    count(*) FILTER (delay_seconds > 0) AS delayed_count,
    100e0 * delayed_count / total_departures AS delayed_pct,
    coalesce(avg(delay_seconds) FILTER (delay_seconds > 0), 0) / 60 AS avg_delay_minutes
FROM landed_reports
WHERE consumed_at >= TIMESTAMP '2025-11-24 18:00:00'
GROUP BY agency
