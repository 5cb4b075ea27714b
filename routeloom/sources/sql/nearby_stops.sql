-- Every stop object of the valid stop files, with the place that was polled.
WITH files AS (
    SELECT
        ingestion_id, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, source_file,
        document -> '$.location' AS location, json_extract(document, '$.stops[*]') AS stops
    FROM (SELECT *, TRY_CAST(raw_json AS JSON) AS document FROM stop_files)
)
SELECT *, stop ->> '$.global_stop_id' AS stop_id
FROM (SELECT * EXCLUDE (stops), unnest(stops) AS stop, generate_subscripts(stops, 1) AS stop_no FROM files)
WHERE json_type(stop) = 'OBJECT'
