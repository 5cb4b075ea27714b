-- uses: recent_reports
SELECT
    id AS departure_id,
    coalesce(nullif(r.stop_name, ''), nullif(global_stop_id, '')) AS stop_name,
    coalesce(nullif(route_short_name, ''), nullif(route_long_name, ''), nullif(global_route_id, '')) AS route_name,
    agency,
    epoch_ms(nullif(scheduled_departure_time, 0) * 1000) AS scheduled_time,
    epoch_ms(nullif(departure_time, 0) * 1000) AS predicted_time,
    delay_seconds,
    consumed_at AS load_timestamp,
    greatest(0, (epoch_us(TIMESTAMP '2025-12-01 18:00:00') - epoch_us(consumed_at)) / 1e6) AS data_age_seconds
FROM recent_reports r
ORDER BY consumed_at DESC, id DESC, event_timestamp DESC, global_stop_id DESC, r.stop_name DESC, global_route_id DESC,
    route_short_name DESC, route_long_name DESC, agency DESC, city DESC, scheduled_departure_time DESC,
    departure_time DESC, is_real_time DESC, trip_search_key DESC, delay_seconds DESC
LIMIT 5000
