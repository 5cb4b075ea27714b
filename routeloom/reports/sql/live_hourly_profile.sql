-- uses: recent_reports
SELECT
    hour(consumed_at)::INTEGER AS hour_of_day,
    count(*) AS departures,
    count(*) FILTER (is_real_time) AS realtime_departures,
    count(*) FILTER (delay_seconds > 0) AS delayed_departures,
    100e0 * delayed_departures / departures AS delayed_pct
FROM recent_reports
GROUP BY hour_of_day
