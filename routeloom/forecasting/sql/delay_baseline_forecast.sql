-- uses: raw_departures_merge
SELECT
    route_id, route_short_name, agency, load_timestamp::DATE AS forecast_date,
    avg(delay_seconds) AS predicted_avg_delay, median(delay_seconds::DOUBLE) AS predicted_median_delay
FROM raw_departures_merge
WHERE delay_seconds IS NOT NULL AND load_timestamp >= DATE '2025-09-02'
GROUP BY ALL
