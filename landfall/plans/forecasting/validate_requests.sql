WITH texts AS (
    SELECT DISTINCT
        request_id, shipment_ref, milestone, customer, carrier, shipper, origin_port, dest_port, origin_service,
        regexp_extract(COLUMNS('book_date|receipt|gate_in|etd|atd|eta'), '^(?:0000|(\d{4}-\d\d-\d\d))', 1)
    FROM transport_requests
), typed AS (
    SELECT request_id, shipment_ref, milestone, customer, carrier, shipper, origin_port, dest_port, origin_service,
        try_cast(COLUMNS('book_date|receipt|gate_in|etd|atd|eta') AS DATE)
    FROM texts
)
SELECT *,
    CASE milestone
        WHEN 'booked' THEN expected_receipt WHEN 'received' THEN actual_receipt
        WHEN 'gate_in' THEN gate_in WHEN 'depart' THEN atd
    END AS anchor_date,
    CASE
        WHEN milestone IN ('booked', 'received', 'gate_in', 'depart') IS NOT TRUE THEN 'unknown_milestone'
        WHEN anchor_date IS NULL THEN 'no_anchor'
        WHEN etd IS NULL AND milestone != 'booked' THEN 'no_etd'
        ELSE 'ok'
    END AS status
FROM typed
