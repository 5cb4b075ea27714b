-- uses: service_dates
WITH calls AS (
    SELECT *, [part::INTEGER FOR part IN split(trim(departure_time, ' '), ':')] AS clock
    FROM landing_stop_times
    WHERE stop_id IS NOT NULL AND regexp_full_match(trim(departure_time, ' '), '\d\d?:\d\d?(:\d\d?)?')
), dated AS (
    SELECT DISTINCT
        agency,
        if(starts_with(route_id, agency || ':'), route_id, agency || ':' || route_id) AS route_id,
        if(starts_with(stop_id, agency || ':'), stop_id, agency || ':' || stop_id) AS stop_id,
        trip_id,
        epoch(d.service_date)::BIGINT + clock[1] * 3600 + clock[2] * 60 + coalesce(clock[3], 0)
            AS scheduled_departure_time
    FROM (SELECT agency, max(feed_id) AS feed_id FROM landing_trips GROUP BY agency)
    JOIN landing_trips t USING (agency, feed_id)
    JOIN calls USING (agency, feed_id, trip_id)
    JOIN service_dates d USING (agency, feed_id, service_id)
    WHERE t.route_id <> '' AND d.service_date BETWEEN DATE '2025-10-02' AND DATE '2025-11-30'
        AND clock[1] < 48 AND clock[2] < 60 AND coalesce(clock[3], 0) < 60
)
SELECT
    concat_ws('_', route_id, stop_id, trip_id, scheduled_departure_time) AS departure_id,
    *,
    0 AS delay_seconds,
    false AS is_real_time
FROM dated
