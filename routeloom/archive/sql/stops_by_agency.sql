-- uses: nearby_stops
WITH sightings AS (
    SELECT
        stop_id,
        coalesce(location ->> '$.name', 'Unknown') AS location_name,
        coalesce(
            stop ->> '$.agencies[0].name', if(contains(stop_id, ':'), split_part(stop_id, ':', 1), 'UNKNOWN')
        ) AS agency
    FROM nearby_stops
)
SELECT
    location_name,
    agency,
    CASE
        WHEN contains('VELMAR', upper(agency)) OR contains(upper(agency), 'VELMAR') THEN 'VELMAR'
        WHEN contains('QUINOR', upper(agency)) OR contains(upper(agency), 'QUINOR') THEN 'QUINOR'
        ELSE 'OTHER'
    END AS target_agency,
    count(*) AS sightings,
    count(DISTINCT nullif(stop_id, '')) AS stops
FROM sightings
GROUP BY location_name, agency
