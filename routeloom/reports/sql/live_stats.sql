-- uses: recent_reports
WITH today AS (SELECT * FROM recent_reports WHERE consumed_at::DATE = DATE '2025-12-01')
SELECT
    count(*) AS total_rows,
    count(*) FILTER (is_real_time) AS realtime_count,
    coalesce(100e0 * realtime_count / nullif(total_rows, 0), 0) AS realtime_pct,
    coalesce(avg(delay_seconds), 0) AS avg_delay_seconds,
    count(*) FILTER (delay_seconds BETWEEN -300 AND 300) AS on_time_count,
    coalesce(100e0 * on_time_count / nullif(count(delay_seconds), 0), 0) AS on_time_pct,
    max(consumed_at) AS latest_update,
    greatest(0, (epoch_us(TIMESTAMP '2025-12-01 18:00:00') - epoch_us(latest_update)) / 1e6) AS freshness_seconds
FROM (SELECT * FROM today UNION ALL SELECT * FROM recent_reports WHERE NOT EXISTS (SELECT 1 FROM today))
