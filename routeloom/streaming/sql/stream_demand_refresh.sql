-- uses: demand_metrics
SELECT * FROM demand_metrics
