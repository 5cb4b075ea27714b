-- uses: landed_reports
SELECT *
FROM landed_reports
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY consumed_at, event_timestamp NULLS FIRST, global_stop_id NULLS FIRST, stop_name NULLS FIRST,
        global_route_id NULLS FIRST, route_short_name NULLS FIRST, route_long_name NULLS FIRST, agency NULLS FIRST,
        city NULLS FIRST, scheduled_departure_time NULLS FIRST, departure_time NULLS FIRST,
        is_real_time NULLS FIRST, trip_search_key NULLS FIRST, delay_seconds NULLS FIRST
) = 1
