-- uses: queue_documents
SELECT
    partition_no,
    message_offset,
    md5(array_to_string([
        if(json_exists(body, name), coalesce(json_extract_string(body, name), 'None'), '')
        FOR name IN ['$.global_stop_id', '$.global_route_id', '$.trip_search_key', '$.timestamp']
    ], '_')) AS id,
    body ->> '$.timestamp' AS event_timestamp,
    body ->> '$.global_stop_id' AS global_stop_id,
    body ->> '$.stop_name' AS stop_name,
    body ->> '$.global_route_id' AS global_route_id,
    body ->> '$.route_short_name' AS route_short_name,
    body ->> '$.route_long_name' AS route_long_name,
    body ->> '$.agency' AS agency,
    body ->> '$.city' AS city,
    TRY_CAST(body ->> '$.scheduled_departure_time' AS BIGINT) AS scheduled_departure_time,
    TRY_CAST(body ->> '$.departure_time' AS BIGINT) AS departure_time,
    if(json_exists(body, '$.is_real_time'), TRY_CAST(body ->> '$.is_real_time' AS BOOLEAN), false) AS is_real_time,
    body ->> '$.trip_search_key' AS trip_search_key,
    TRY_CAST(body ->> '$.delay_seconds' AS INTEGER) AS delay_seconds,
    received_at AS consumed_at
FROM queue_documents
WHERE topic = 'departures' AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.is_real_time'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND coalesce((body -> '$.scheduled_departure_time')::VARCHAR, 'null')
        = coalesce(scheduled_departure_time::VARCHAR, 'null')
    AND coalesce((body -> '$.departure_time')::VARCHAR, 'null') = coalesce(departure_time::VARCHAR, 'null')
    AND coalesce((body -> '$.delay_seconds')::VARCHAR, 'null') = coalesce(delay_seconds::VARCHAR, 'null')
