-- uses: served_routes
WITH ranked AS (
    SELECT
        row_number() OVER (ORDER BY departures DESC, route_id, agency) AS overall_rank,
        * EXCLUDE (route_short_name, route_long_name)
    FROM served_routes
)
SELECT 'top' AS category, * FROM ranked WHERE overall_rank <= 10
UNION ALL
SELECT 'bottom', * FROM ranked WHERE overall_rank > (SELECT count(*) - 10 FROM ranked)
