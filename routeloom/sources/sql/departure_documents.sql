-- The departure files that are valid JSON, with their shape.
SELECT
    ingestion_id, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, source_file, document,
    CASE
        WHEN json_exists(document, '$.stop') AND json_exists(document, '$.departures') THEN 'single'
        WHEN json_type(document, '$.departures') = 'OBJECT' THEN 'keyed'
        WHEN json_type(document, '$.departures') = 'ARRAY' THEN 'listed'
        WHEN json_type(document) = 'ARRAY' THEN 'bare'
    END AS shape
FROM (SELECT *, TRY_CAST(raw_json AS JSON) AS document FROM departure_files)
WHERE document IS NOT NULL
