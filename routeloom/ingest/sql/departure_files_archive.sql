WITH documents AS (
    SELECT strlen(raw_json) AS bytes, timezone('UTC', min(ingestion_timestamp)) AS ingested_at
    FROM departure_files
    GROUP BY source_file, raw_json
)
SELECT
    strftime(ingested_at, 'year=%Y/month=%m/day=%d/hour=%H') AS folder,
    count(*) AS document_count,
    sum(bytes)::BIGINT AS total_bytes,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM documents
GROUP BY folder
