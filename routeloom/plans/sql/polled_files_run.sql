-- uses: departure_files_load, stop_files_load, stg_departures, stg_routes, stg_stops, stg_alerts
-- uses: archive_departures_load, archive_routes_load, archive_stops
SELECT *, if(row_count > 0, 'ok', 'empty') AS status
FROM (
    SELECT 'RAW' AS layer, 'raw_departure_documents' AS table_name, count(*) AS row_count FROM departure_files_load
    UNION ALL SELECT 'RAW', 'raw_stop_documents', count(*) FROM stop_files_load
    UNION ALL SELECT 'STAGING', 'stg_departures', count(*) FROM stg_departures
    UNION ALL SELECT 'STAGING', 'stg_routes', count(*) FROM stg_routes
    UNION ALL SELECT 'STAGING', 'stg_stops', count(*) FROM stg_stops
    UNION ALL SELECT 'STAGING', 'stg_alerts', count(*) FROM stg_alerts
    UNION ALL SELECT 'ARCHIVE', 'archive_departures', count(*) FROM archive_departures_load
    UNION ALL SELECT 'ARCHIVE', 'archive_routes', count(*) FROM archive_routes_load
    UNION ALL SELECT 'ARCHIVE', 'archive_stops', count(*) FROM archive_stops
)
