-- uses: polled_departures, historical_departures, recent_messages
WITH offered AS (
    SELECT 1 AS origin_no, departure_id, route_id, city, delay_seconds AS delay FROM polled_departures
    UNION ALL
    SELECT 2, departure_id, route_id, NULL, NULL FROM historical_departures
    UNION ALL
    SELECT 3, departure_id, route_id, city, delay_seconds FROM recent_messages
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY route_id, city) AS in_city
    FROM (SELECT * FROM offered QUALIFY origin_no = min(origin_no) OVER (PARTITION BY departure_id))
)
SELECT
    route_id,
    coalesce(first(city ORDER BY in_city DESC, city) FILTER (city <> ''), 'Unknown') AS city,
    count(*) FILTER (origin_no = 1) AS polled_departures,
    count(*) FILTER (origin_no = 2) AS scheduled_departures,
    count(*) FILTER (origin_no = 3) AS live_departures,
    coalesce(100 * count_if(abs(delay) <= 300) / nullif(count(delay), 0), 100) AS on_time_pct,
    coalesce(avg(delay), 0) AS avg_delay_seconds,
    CASE WHEN on_time_pct >= 90 THEN 'healthy' WHEN on_time_pct >= 75 THEN 'warning' ELSE 'critical' END AS status
FROM kept
GROUP BY route_id
