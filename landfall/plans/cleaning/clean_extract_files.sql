-- reads: delivered_records as shipment_extracts
-- uses: clean_shipments
SELECT file_id, line_no, clean_shipments.* EXCLUDE (record_id)
FROM clean_shipments JOIN delivered_records USING (record_id)
