-- The landed live reports, repeats included, with their time in UTC.
SELECT * REPLACE (timezone('UTC', consumed_at) AS consumed_at)
FROM landing_departures
