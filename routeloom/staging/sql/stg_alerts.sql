-- uses: single_stop_routes
WITH alerts AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS alert, generate_subscripts(elements, 1) AS alert_no
    FROM (SELECT *, json_extract(route, '$.alerts[*]') AS elements FROM single_stop_routes)
)
SELECT
    md5(concat(
        route ->> '$.global_route_id', '|', alert ->> '$.title', '|', alert ->> '$.created_at', '|',
        strftime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S.%g')
    )) AS alert_key,
    alert ->> '$.title' AS alert_title,
    alert ->> '$.description' AS alert_description,
    alert ->> '$.severity' AS alert_severity,
    alert ->> '$.effect' AS alert_effect,
    alert ->> '$.cause' AS alert_cause,
    alert ->> '$.url' AS alert_url,
    route ->> '$.global_route_id' AS route_global_id,
    epoch_ms((alert ->> '$.created_at')::BIGINT * 1000) AS alert_created_at,
    epoch_ms((alert ->> '$.updated_at')::BIGINT * 1000) AS alert_updated_at,
    nullif(json_normalize(alert -> '$.active_period')::VARCHAR, 'null') AS active_period,
    nullif(json_normalize(alert -> '$.informed_entities')::VARCHAR, 'null') AS informed_entities,
    ingestion_id,
    ingestion_timestamp,
    source_file
FROM alerts
WHERE alert_title IS NOT NULL OR alert_description IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alert_key ORDER BY ingestion_id DESC, route_no DESC, alert_no DESC) = 1
