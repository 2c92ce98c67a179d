-- The extracts together with the delivered records.
-- uses: distinct_extract_records
SELECT * FROM shipment_extracts
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, line_no),
    (SELECT coalesce(max(record_id), 0) FROM shipment_extracts) + row_number() OVER (ORDER BY file_id, line_no) AS record_id
FROM distinct_extract_records
