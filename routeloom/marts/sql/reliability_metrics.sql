-- uses: scheduled_reports, headway_gaps
WITH delays AS (
    SELECT
        route_global_id, max(route_short_name) AS route_short_name, departure_date, departure_hour,
        count(*) AS total_departures,
        count(*) FILTER (delay_seconds <= 0) AS on_time_departures,
        0::BIGINT AS early_departures,
        count(*) FILTER (delay_seconds BETWEEN 1 AND 300) AS late_departures,
        count(*) FILTER (delay_seconds > 300) AS very_late_departures,
        100e0 * on_time_departures / total_departures AS on_time_pct,
        avg(delay_seconds) AS avg_delay_seconds,
        median(delay_seconds::DOUBLE) AS median_delay_seconds,
        stddev_samp(delay_seconds) AS stddev_delay_seconds,
        max(load_timestamp) AS last_update
    FROM scheduled_reports
    WHERE route_id IS NOT NULL AND departure_date IS NOT NULL
    GROUP BY route_global_id, departure_date, departure_hour
), gaps AS (
    SELECT
        route_id AS route_global_id, departure_date, departure_hour, count(*) AS gap_count,
        avg(headway_seconds) / 60 AS avg_headway_minutes,
        median(headway_seconds::DOUBLE) / 60 AS median_headway_minutes,
        round(stddev_samp(headway_seconds) / avg(headway_seconds), 14) AS headway_cv
    FROM headway_gaps
    GROUP BY ALL
)
SELECT
    md5(concat_ws('-', route_global_id, departure_date, departure_hour)) AS id,
    delays.* EXCLUDE (last_update),
    coalesce(gap_count, 0) AS headway_count,
    avg_headway_minutes,
    median_headway_minutes,
    headway_cv,
    CASE WHEN total_departures >= 3 THEN
        on_time_pct / 2 + greatest(0, 30 - 3 * (coalesce(avg_delay_seconds, 0) / 60))
        + CASE WHEN headway_cv < 0.3 THEN 20 WHEN headway_cv < 0.5 THEN 15 WHEN headway_cv >= 0.7 THEN 5 ELSE 10 END
    END AS reliability_score,
    last_update
FROM delays LEFT JOIN gaps USING (route_global_id, departure_date, departure_hour)
