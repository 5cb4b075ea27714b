-- uses: departure_documents
SELECT
    ingestion_id,
    source_file,
    coalesce(document ->> '$.stop.global_stop_id', '') AS stop_global_id,
    coalesce(document ->> '$.stop.stop_name', '') AS stop_name,
    CASE
        WHEN NOT json_exists(document, '$.timestamp') THEN ingestion_timestamp
        WHEN regexp_full_match(document ->> '$.timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?')
            THEN TRY_CAST(document ->> '$.timestamp' AS TIMESTAMP)
    END AS fetch_timestamp,
    try_strptime(
        regexp_extract(source_file, 'year=\d+/month=\d+/day=\d+/hour=\d+'), 'year=%Y/month=%m/day=%d/hour=%H'
    ) AS folder_hour,
    list_has_all(json_keys(document), ['stop', 'departures', 'timestamp']) AS has_required_fields
FROM departure_documents
WHERE json_type(document) = 'OBJECT'
