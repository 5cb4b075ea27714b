SELECT 'landing_stops' AS table_name, count(*) AS row_count FROM landing_stops
UNION ALL SELECT 'landing_routes', count(*) FROM landing_routes
UNION ALL SELECT 'landing_trips', count(*) FROM landing_trips
UNION ALL SELECT 'landing_stop_times', count(*) FROM landing_stop_times
UNION ALL SELECT 'landing_departures', count(*) FROM landing_departures
UNION ALL SELECT 'load_history', count(*) FROM load_history
