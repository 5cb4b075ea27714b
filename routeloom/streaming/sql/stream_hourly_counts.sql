-- uses: landed_reports
SELECT
    agency,
    date_trunc('hour', consumed_at) AS hour_start,
    count(*) AS departures,
    count(*) FILTER (is_real_time) AS realtime_departures,
    count(*) FILTER (delay_seconds > 0) AS delayed_departures
FROM landed_reports
GROUP BY ALL
