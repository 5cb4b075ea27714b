-- uses: polled_departures
SELECT * EXCLUDE (city) FROM polled_departures
