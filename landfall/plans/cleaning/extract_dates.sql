-- Every date field of every record: its text, null if missing, and the date that the text stands for.
WITH texts AS (
    SELECT record_id, batch, field, nullif(nullif(text, ''), 'NA') AS text, replace(left(text, 10), '-', '/') AS head
    FROM shipment_extracts UNPIVOT INCLUDE NULLS (text FOR field IN (
        po_line_uploaded, poh_client_date, poh_upload_date, book_date, receipt_date, consolidation_date, etd, eta,
        atd, ata, earliest_receipt, expected_receipt, latest_receipt, actual_receipt, empty_dispatch, gate_in,
        loaded_on_vessel, consolidation_date_2, unload, gate_out, empty_return, confirmation_date
    ))
)
SELECT record_id, batch, field, text,
    CASE WHEN regexp_full_match(head, '\d{1,2}/\d{1,2}/\d{4}') AND head NOT LIKE '%/0000' THEN
        CASE batch WHEN 'recent' THEN try_strptime(head, '%m/%d/%Y') ELSE try_strptime(head, '%d/%m/%Y') END::DATE
    END AS day
FROM texts
