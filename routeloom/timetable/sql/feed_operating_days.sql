-- uses: service_dates
SELECT agency, feed_id, service_date, count(*) AS services
FROM service_dates
GROUP BY ALL
