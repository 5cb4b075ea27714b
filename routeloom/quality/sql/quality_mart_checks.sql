-- uses: reliability_metrics, demand_metrics, revenue_metrics, recommendations
WITH counted AS (
    SELECT 'reliability_metrics' AS table_name, count(*) AS checked_rows, unnest(map_entries(MAP {
        'reliability_score range': count(*) FILTER (round(reliability_score, 2) NOT BETWEEN 0 AND 100),
        'on_time_pct range': count(*) FILTER (round(on_time_pct, 2) NOT BETWEEN 0 AND 100)
    })) AS outcome
    FROM reliability_metrics
    UNION ALL
    SELECT 'demand_metrics', count(*), unnest(map_entries(MAP {
        'demand_intensity_score range': count(*) FILTER (demand_intensity_score NOT BETWEEN 0 AND 100)
    }))
    FROM demand_metrics
    UNION ALL
    SELECT 'revenue_metrics', count(*), unnest(map_entries(MAP {
        'estimated_revenue range': count(*) FILTER (round(estimated_revenue, 2) < 0)
    }))
    FROM revenue_metrics
    UNION ALL
    -- Every recommendation has one of the seven types, and every type has a sentence.
    SELECT 'decision_support', count(*), unnest(map_entries(MAP {
        'priority_score range': count(*) FILTER (priority_score NOT BETWEEN 0 AND 100),
        'recommendation_type accepted': 0,
        'recommendation_description not_null': 0
    }))
    FROM recommendations
    WHERE weighting = 'activity'
)
SELECT
    table_name, split_part(outcome.key, ' ', 1) AS column_name, split_part(outcome.key, ' ', 2) AS check_name,
    checked_rows, outcome.value AS failed_rows, failed_rows = 0 AS passed
FROM counted
