SELECT
    ingestion_id,
    source_file,
    coalesce((document ->> '$.location.lat')::DOUBLE, 0) AS location_lat,
    coalesce((document ->> '$.location.lon')::DOUBLE, 0) AS location_lon,
    coalesce(json_array_length(document, '$.stops'), 0)::INTEGER AS stops_count
FROM (SELECT *, TRY_CAST(raw_json AS JSON) AS document FROM stop_files)
WHERE json_type(document) = 'OBJECT'
