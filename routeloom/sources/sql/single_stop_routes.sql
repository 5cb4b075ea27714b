-- uses: departure_documents
-- Every route of the files that describe a single stop.
SELECT * EXCLUDE (routes), unnest(routes) AS route, generate_subscripts(routes, 1) AS route_no
FROM (
    SELECT
        ingestion_id, ingestion_timestamp, source_file, document -> '$.stop' AS stop,
        json_extract(document, '$.departures.route_departures[*]') AS routes
    FROM departure_documents
    WHERE shape = 'single'
)
