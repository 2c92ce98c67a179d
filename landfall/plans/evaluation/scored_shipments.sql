-- uses: milestone_labels
SELECT DISTINCT record_id, run_id, milestone, in_service, carrier, origin_port, dest_port,
    anchor_date, unload, y, y_hat,
    y_hat - y AS error
FROM forecast_log
JOIN model_runs USING (run_id)
JOIN milestone_labels USING (record_id, milestone)
JOIN (
    VALUES ('booked', 20, 100), ('received', 20, 70), ('gate_in', 10, 100), ('depart', 10, 40)
) bounds(milestone, low, high) USING (milestone)
WHERE isfinite(y_hat) AND y > low AND y < high
