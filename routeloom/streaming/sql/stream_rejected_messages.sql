-- uses: queue_documents, stream_messages_to_landing
WITH rejected AS (
    SELECT *, [
        coalesce(json_extract(body, path)::VARCHAR, 'null')
        FOR path IN ['$.scheduled_departure_time', '$.departure_time', '$.is_real_time']
    ] AS sent
    FROM queue_documents ANTI JOIN stream_messages_to_landing USING (partition_no, message_offset)
    WHERE topic = 'departures'
)
SELECT partition_no, message_offset, received_at, CASE
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not a JSON object'
    WHEN sent[1] <> coalesce(TRY_CAST(sent[1] AS BIGINT)::VARCHAR, 'null') THEN 'mistyped scheduled_departure_time'
    WHEN sent[2] <> coalesce(TRY_CAST(sent[2] AS BIGINT)::VARCHAR, 'null') THEN 'mistyped departure_time'
    WHEN sent[3] NOT IN ('true', 'false', 'null') THEN 'mistyped is_real_time'
    ELSE 'mistyped delay_seconds'
END AS problem
FROM rejected
