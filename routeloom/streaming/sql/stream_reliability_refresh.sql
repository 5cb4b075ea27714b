-- uses: reliability_metrics
SELECT * FROM reliability_metrics
