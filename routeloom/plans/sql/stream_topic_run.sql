-- uses: queue_documents, stream_messages_to_landing, stream_departure_messages
WITH messages AS (
    SELECT received_at, true AS is_backlog, id
    FROM queue_documents LEFT JOIN stream_messages_to_landing USING (partition_no, message_offset)
    WHERE topic = 'departures'
    UNION ALL
    SELECT
        event_timestamp::TIMESTAMP, false,
        md5(concat_ws('_', global_stop_id, global_route_id, trip_search_key, event_timestamp))
    FROM stream_departure_messages
)
SELECT
    date_trunc('hour', received_at)::TIMESTAMP AS received_hour,
    count(*) FILTER (is_backlog) AS backlog_messages,
    count(*) FILTER (NOT is_backlog) AS produced_messages,
    count(id) AS landed_rows,
    count(*) - count(id) AS rejected_messages,
    count(DISTINCT id) AS distinct_ids
FROM messages
GROUP BY received_hour
