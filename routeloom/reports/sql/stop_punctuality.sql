-- uses: raw_departures_merge, raw_stops_merge
WITH observed AS (
    SELECT
        stop_id,
        max(nullif(stop_name, '')) AS reported_name,
        count(*) AS departures,
        count(delay_seconds) AS measured_departures,
        coalesce(100 * count_if(abs(delay_seconds) <= 300) / nullif(measured_departures, 0), 100) AS on_time_pct,
        coalesce(avg(delay_seconds), 0) AS avg_delay_seconds
    FROM raw_departures_merge
    WHERE stop_id IS NOT NULL
    GROUP BY stop_id
)
SELECT
    stop_id, coalesce(nullif(stop_name, ''), reported_name, 'Unknown Stop') AS stop_name, stop_lat, stop_lon,
    departures, measured_departures, on_time_pct, avg_delay_seconds,
    CASE
        WHEN on_time_pct >= 90 THEN 'excellent'
        WHEN on_time_pct >= 75 THEN 'good'
        WHEN on_time_pct >= 60 THEN 'poor'
        ELSE 'very_poor'
    END AS performance_band
FROM observed LEFT JOIN raw_stops_merge USING (stop_id)
