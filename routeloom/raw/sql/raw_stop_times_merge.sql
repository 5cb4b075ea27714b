SELECT * EXCLUDE (feed_id) REPLACE (timezone('UTC', loaded_at) AS loaded_at)
FROM landing_stop_times
QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_id, stop_sequence
    ORDER BY loaded_at DESC, arrival_time DESC, departure_time DESC, stop_headsign DESC, pickup_type DESC,
        drop_off_type DESC, shape_dist_traveled DESC, timepoint DESC, agency DESC, feed_id DESC, service_date DESC
) = 1
