-- uses: nearby_stops
SELECT
    stop_id AS global_stop_id,
    coalesce(stop ->> '$.stop_name', stop_id) AS stop_name,
    coalesce(location ->> '$.name', 'Unknown') AS city,
    if(contains(stop_id, ':'), split_part(stop_id, ':', 1), 'Unknown') AS agency,
    ingestion_id,
    ingestion_timestamp AS first_seen_at
FROM nearby_stops
WHERE stop_id <> ''
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY ingestion_timestamp, ingestion_id, stop_no) = 1
