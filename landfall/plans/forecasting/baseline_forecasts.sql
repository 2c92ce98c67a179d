-- uses: validate_requests, baseline_means
SELECT request_id, shipment_ref, milestone, carrier, origin_port, dest_port, anchor_date, y_hat,
    anchor_date + round_even(y_hat, 0)::INT AS estimated_unload
FROM validate_requests LEFT JOIN baseline_means USING (milestone, carrier, origin_port, dest_port)
WHERE status = 'ok'
