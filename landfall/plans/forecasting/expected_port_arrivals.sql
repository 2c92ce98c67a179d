-- uses: baseline_forecasts
WITH latest AS (
    SELECT f.*, r.customer
    FROM baseline_forecasts f JOIN transport_requests r USING (request_id)
    WHERE f.shipment_ref IS NOT NULL AND estimated_unload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.shipment_ref ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT customer, dest_port, date_trunc('week', estimated_unload)::DATE AS week_start, count(*) AS shipments,
    count(*) FILTER (milestone = 'depart') AS at_sea
FROM latest
GROUP BY ALL
