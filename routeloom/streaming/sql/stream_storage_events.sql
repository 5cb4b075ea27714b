-- uses: queue_documents
WITH records AS (
    SELECT partition_no, message_offset, unnest(elements) AS record, generate_subscripts(elements, 1) AS record_no
    FROM (SELECT *, json_extract(body, '$.Records[*]') AS elements FROM queue_documents WHERE topic = 'storage-events')
)
SELECT
    partition_no, message_offset, (record_no - 1)::INTEGER AS record_index,
    record ->> '$.s3.bucket.name' AS bucket_name, record ->> '$.s3.object.key' AS object_key
FROM records
WHERE (record ->> '$.eventSource') = 'aws:s3' AND bucket_name <> '' AND object_key <> ''
