-- uses: revenue_metrics
SELECT * FROM revenue_metrics
