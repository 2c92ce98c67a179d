-- Every shipment once per milestone, with that milestone's anchor and label.
-- uses: typed_shipments
SELECT record_id, carrier, origin_port, dest_port, unload,
    unnest(['booked', 'received', 'gate_in', 'depart']) AS milestone,
    unnest([expected_receipt, actual_receipt, gate_in, atd]) AS anchor_date,
    unnest([y_book, y_receive, y_gate, y_depart]) AS y
FROM typed_shipments
