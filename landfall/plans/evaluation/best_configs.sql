-- uses: regression_metrics
SELECT milestone, (row_number() OVER (PARTITION BY milestone ORDER BY mape, mae, run_id))::INT AS position,
    run_id, depth, trees, n, mape, mae
FROM regression_metrics JOIN model_runs USING (run_id, milestone)
WHERE family = 'forest'
QUALIFY position <= 5
