-- uses: scored_shipments, error_bounds
WITH estimates AS (
    SELECT *, anchor_date + round_even(y_hat, 0)::INT AS estimated_unload FROM scored_shipments WHERE in_service
)
SELECT record_id, run_id, milestone, estimated_unload - round_even(q90, 0)::INT AS earliest, estimated_unload,
    estimated_unload - round_even(q10, 0)::INT AS latest, unload
FROM estimates LEFT JOIN error_bounds USING (milestone, carrier, origin_port, dest_port)
