-- uses: single_stop_routes
SELECT
    route ->> '$.global_route_id' AS route_global_id,
    split_part(route_global_id, ':', 1) AS agency,
    route ->> '$.mode' AS mode,
    route ->> '$.route_long_name' AS route_long_name,
    route ->> '$.route_short_name' AS route_short_name,
    route ->> '$.route_color' AS route_color,
    route ->> '$.route_text_color' AS route_text_color,
    CASE
        WHEN upper(mode) IN ('TRAM', 'STREETCAR') THEN 0
        WHEN upper(mode) IN ('SUBWAY', 'METRO') THEN 1
        WHEN upper(mode) = 'RAIL' THEN 2
        WHEN upper(mode) = 'BUS' THEN 3
        WHEN upper(mode) = 'FERRY' THEN 4
        ELSE 99
    END AS route_type,
    (route ->> '$.fares[0].price_min.value')::DOUBLE AS min_fare,
    (route ->> '$.fares[0].price_max.value')::DOUBLE AS max_fare,
    route ->> '$.fares[0].price_min.currency_code' AS fare_currency,
    ingestion_timestamp AS first_seen_at,
    ingestion_timestamp AS last_seen_at
FROM single_stop_routes
WHERE route_global_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY route_global_id ORDER BY ingestion_timestamp DESC, ingestion_id DESC, route_no DESC
) = 1
