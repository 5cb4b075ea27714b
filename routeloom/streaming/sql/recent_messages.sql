-- uses: stream_messages_to_landing
SELECT
    'STREAM_' || id AS departure_id, global_stop_id AS stop_id, global_route_id AS route_id, agency, city,
    scheduled_departure_time, departure_time AS actual_departure_time, delay_seconds,
    coalesce(is_real_time, false) AS is_real_time, consumed_at AS load_timestamp
FROM stream_messages_to_landing
WHERE consumed_at >= TIMESTAMP '2025-12-01 17:00:00'
    AND scheduled_departure_time IS NOT NULL AND departure_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY consumed_at, partition_no, message_offset) = 1
