SELECT * EXCLUDE (feed_id) REPLACE (timezone('UTC', loaded_at) AS loaded_at)
FROM landing_trips
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY loaded_at DESC, route_id DESC, service_id DESC, trip_headsign DESC, trip_short_name DESC,
        direction_id DESC, block_id DESC, shape_id DESC, wheelchair_accessible DESC, agency DESC
) = 1
