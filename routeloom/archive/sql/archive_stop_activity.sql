-- uses: archive_stops, archive_departures_load
SELECT *, if(departures > 0, 'active', 'inactive') AS status
FROM (
    SELECT * EXCLUDE (city), (SELECT count(*) FROM archive_departures_load d WHERE d.stop_id = s.stop_id) AS departures
    FROM archive_stops s
)
