-- uses: recent_reports
WITH classed AS (
    SELECT id, CASE
        WHEN delay_seconds IS NULL THEN 5
        ELSE 1 + len([bound FOR bound IN [0, 300, 600] IF delay_seconds > bound])
    END::INTEGER AS severity_order
    FROM recent_reports
), classes (severity_order, severity) AS (
    VALUES (1, 'On-Time/Early'), (2, 'Minor (0-5min)'), (3, 'Major (5-10min)'), (4, 'Severe (>10min)'),
        (5, 'No Delay Data')
)
SELECT severity_order, severity, count(id) AS departures
FROM classes LEFT JOIN classed USING (severity_order)
GROUP BY ALL
