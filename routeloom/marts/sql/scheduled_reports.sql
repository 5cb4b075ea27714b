-- uses: raw_departures_merge
-- The live departures with the UTC date and hour for which they were scheduled.
SELECT
    *,
    route_id AS route_global_id,
    epoch_ms(scheduled_departure_time * 1000)::DATE AS departure_date,
    hour(epoch_ms(scheduled_departure_time * 1000))::INTEGER AS departure_hour
FROM raw_departures_merge
