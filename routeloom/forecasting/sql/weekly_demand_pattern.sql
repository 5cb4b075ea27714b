-- uses: raw_departures_merge
SELECT
    agency,
    dayofweek(scheduled_at)::INTEGER AS day_of_week,
    hour(scheduled_at)::INTEGER AS hour_of_day,
    count(*) AS departures,
    count(DISTINCT scheduled_at::DATE) AS dates_seen,
    departures / dates_seen AS avg_departures
FROM (SELECT agency, epoch_ms(scheduled_departure_time * 1000) AS scheduled_at FROM raw_departures_merge)
WHERE scheduled_at >= TIMESTAMP '2025-11-01 18:00:00'
GROUP BY agency, day_of_week, hour_of_day
