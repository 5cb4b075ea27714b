SELECT * EXCLUDE (feed_id) REPLACE (timezone('UTC', loaded_at) AS loaded_at)
FROM landing_routes
QUALIFY row_number() OVER (
    PARTITION BY route_id, agency
    ORDER BY loaded_at DESC, agency_id DESC, route_short_name DESC, route_long_name DESC, route_desc DESC,
        route_type DESC, route_url DESC, route_color DESC, route_text_color DESC
) = 1
