WITH keyed AS (
    SELECT *, CASE WHEN list_has_any(
        [coalesce(part, '') FOR part IN [customer, booking_number, po_number, equipment_number]], ['', 'NA']
    ) THEN record_id END AS own_line
    FROM shipment_extracts
)
SELECT record_id, customer, booking_number, po_number, equipment_number, batch, atd, ata, unload,
    count(*) OVER line AS versions, min(record_id) OVER line AS first_record_id
FROM keyed
WINDOW line AS (PARTITION BY customer, booking_number, po_number, equipment_number, own_line)
QUALIFY row_number() OVER (line ORDER BY exported_at DESC, record_id DESC) = 1
