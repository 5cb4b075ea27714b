-- Delay statistics of the landed reports that carry a delay, by the names of their route.
SELECT
    route_short_name, route_long_name, agency,
    count(*) AS total_departures,
    count(*) FILTER (delay_seconds > 0) AS delayed_count,
    count(*) FILTER (delay_seconds <= 0) AS on_time_count,
    avg(delay_seconds) FILTER (delay_seconds > 0) AS mean_lateness,
    avg(delay_seconds) AS mean_delay,
    max(delay_seconds) AS max_delay
FROM landing_departures
WHERE delay_seconds IS NOT NULL
GROUP BY ALL
