-- uses: route_summary, route_summary_daily
-- The recommended action for every route, under both weightings of its days.
WITH summaries AS (
    SELECT 'activity' AS weighting, * FROM route_summary
    UNION ALL
    SELECT 'day', * FROM route_summary_daily
), judged AS (
    SELECT
        *,
        round(crowded_pct, 9) > 20 AS crowded,
        round(on_time_pct, 9) < 85 AS unpunctual,
        round(capacity_utilization, 9) < 30 AS underused,
        CASE
            WHEN crowded AND round(capacity_utilization, 9) > 70 THEN 95
            WHEN unpunctual AND round(avg_delay_seconds, 9) > 180 THEN 90
            WHEN round(reliability_score, 9) < 70 AND round(demand_intensity, 9) > 60 THEN 85
            WHEN round(revenue_loss / total_revenue, 12) > 0.05 THEN 80
            WHEN round(avg_headway_minutes, 9) > 15 AND round(demand_intensity, 9) > 50 THEN 75
            ELSE if(underused, 50, 30)
        END AS priority,
        CASE
            WHEN priority < 90 AND underused AND round(demand_intensity, 9) < 30 THEN 'REDUCE_FREQUENCY'
            ELSE coalesce(MAP {
                95: 'ADD_BUSES', 90: 'IMPROVE_RELIABILITY', 85: 'FLEET_REALLOCATION',
                80: 'REVENUE_RECOVERY', 75: 'INCREASE_FREQUENCY'
            }[priority], 'MONITOR')
        END AS recommendation_type
    FROM summaries
)
SELECT
    md5(route_global_id || '-' || recommendation_type) AS id,
    * EXCLUDE (crowded, unpunctual, underused, priority),
    priority AS priority_score,
    CASE
        WHEN crowded THEN 2 * crowded_pct
        WHEN unpunctual THEN 2 * (100 - on_time_pct)
        ELSE if(underused, 50 - capacity_utilization, 20)
    END AS impact_score
FROM judged
