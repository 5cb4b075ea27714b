-- uses: timed_reports
SELECT
    agency,
    count(*) AS total_rows,
    count(*) FILTER (seen_at >= TIMESTAMP '2025-12-01 17:00:00') AS recent_rows,
    if(recent_rows > 0, 'active', 'inactive') AS status,
    max(consumed_at) AS latest_at,
    greatest(0, (epoch_us(TIMESTAMP '2025-12-01 18:00:00') - epoch_us(latest_at)) // 1000000) AS age_seconds,
    CASE
        WHEN age_seconds < 60 THEN 'good'
        WHEN age_seconds < 300 THEN 'warning'
        ELSE if(age_seconds <= 86400, 'bad', 'none')
    END AS freshness_band,
    CASE
        WHEN age_seconds < 60 THEN format('{}s ago', age_seconds)
        WHEN age_seconds < 3600 THEN format('{}m {}s ago', age_seconds // 60, age_seconds % 60)
        WHEN age_seconds <= 86400 THEN format('{}h {}m ago', age_seconds // 3600, age_seconds % 3600 // 60)
        ELSE format('{}d ago', age_seconds // 86400)
    END AS age_text
FROM timed_reports
GROUP BY agency
