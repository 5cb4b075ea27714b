-- uses: raw_departures_merge
SELECT route_id, load_timestamp::DATE AS load_date, count(*) AS report_count, avg(delay_seconds) AS avg_delay_seconds
FROM raw_departures_merge
WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL AND load_timestamp >= DATE '2025-09-02'
GROUP BY ALL
HAVING report_count >= 5
