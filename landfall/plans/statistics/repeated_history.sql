-- Both histories with their shipments, each row written out as often as its weight says.
-- uses: weighted_history, typed_shipments
SELECT history, route, pod, poo, unnest(range(weight)) AS copy, typed_shipments.*,
    carrier || origin_port || dest_port IS NOT NULL AS has_lane
FROM weighted_history JOIN typed_shipments USING (record_id)
