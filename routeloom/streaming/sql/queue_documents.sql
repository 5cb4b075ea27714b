-- Each message once, with its value as JSON if it is valid.
SELECT DISTINCT
    topic, partition_no, message_offset, timezone('UTC', received_at) AS received_at,
    TRY_CAST(message_value AS JSON) AS body
FROM queue_messages
