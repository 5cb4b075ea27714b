-- uses: raw_stops_merge, raw_routes_merge, raw_stop_times_merge, timed_reports
SELECT
    (SELECT count(DISTINCT agency) FROM raw_routes_merge) AS agencies,
    (SELECT count(*) FROM raw_routes_merge) AS routes,
    (SELECT count(*) FROM raw_stops_merge) AS stops,
    (SELECT count(*) FROM raw_stop_times_merge) AS stop_times,
    count(*) AS landed_reports,
    count(*) FILTER (seen_at >= TIMESTAMP '2025-12-01 17:00:00') AS recent_reports,
    if(recent_reports > 0, 'active', 'inactive') AS stream_status,
    max(consumed_at) AS last_landed_at
FROM timed_reports
