SELECT * EXCLUDE (feed_id) REPLACE (timezone('UTC', loaded_at) AS loaded_at)
FROM landing_stops
QUALIFY row_number() OVER (
    PARTITION BY stop_id
    ORDER BY loaded_at DESC, stop_code DESC, stop_name DESC, stop_desc DESC, stop_lat DESC, stop_lon DESC,
        zone_id DESC, stop_url DESC, location_type DESC, parent_station DESC, agency DESC
) = 1
