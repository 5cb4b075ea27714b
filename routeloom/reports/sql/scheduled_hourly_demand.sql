-- uses: route_calls
WITH timed AS (
    SELECT route_id, split_part(trim(departure_time, ' '), ':', 1)::INTEGER AS hour_of_day
    FROM route_calls
    WHERE regexp_full_match(trim(departure_time, ' '), '\d\d?(:[0-5]?\d){1,2}')
)
SELECT
    hour_of_day,
    printf('%02d:00', hour_of_day) AS hour_label,
    count(route_id) AS departures,
    count(DISTINCT route_id) AS routes,
    (SELECT count(*) // 24 FROM route_calls) * if(hour_of_day IN (7, 8, 9, 17, 18, 19), 18, 6) // 10
        AS estimated_departures
FROM (SELECT unnest(range(24))::INTEGER AS hour_of_day) LEFT JOIN timed USING (hour_of_day)
GROUP BY hour_of_day
