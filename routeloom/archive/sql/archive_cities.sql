-- uses: archive_stops
SELECT city, count(*) AS stops, count(DISTINCT agency) AS agencies
FROM archive_stops
WHERE city <> ''
GROUP BY city
