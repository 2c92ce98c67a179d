-- uses: baseline_forecasts
SELECT shipment_ref, request_id, milestone, estimated_unload,
    first_value(estimated_unload) OVER (shipment ORDER BY requested_at, request_id) AS first_estimate,
    (estimated_unload - first_estimate)::INT AS shift_days, count(*) OVER shipment AS forecasts
FROM baseline_forecasts JOIN (SELECT DISTINCT request_id, requested_at FROM transport_requests) USING (request_id)
WHERE shipment_ref IS NOT NULL AND estimated_unload IS NOT NULL
WINDOW shipment AS (PARTITION BY shipment_ref)
QUALIFY row_number() OVER (shipment ORDER BY requested_at DESC, request_id DESC) = 1
