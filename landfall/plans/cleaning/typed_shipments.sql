-- uses: extract_dates, screened_records
WITH dates AS (
    PIVOT (SELECT record_id, field, day FROM extract_dates)
    ON field IN (
        'book_date', 'expected_receipt', 'latest_receipt', 'actual_receipt', 'consolidation_date', 'gate_in',
        'etd', 'atd', 'eta', 'ata', 'unload'
    )
    USING min(day)
), texts AS (
    SELECT record_id, customer, nullif(nullif(COLUMNS([
        'shipper', 'vocc_carrier', 'cbl_number', 'origin_port', 'origin_country', 'dest_port', 'dest_country',
        'origin_service', 'equipment_number'
    ]), ''), 'NA')
    FROM screened_records
    WHERE outcome = 'kept'
)
SELECT record_id, customer, shipper, coalesce(vocc_carrier, cbl_number) AS carrier,
    origin_port, origin_country, dest_port, dest_country, origin_service, equipment_number,
    dates.* EXCLUDE (record_id),
    (unload - expected_receipt)::INT AS y_book, (unload - actual_receipt)::INT AS y_receive,
    (unload - gate_in)::INT AS y_gate, (unload - atd)::INT AS y_depart
FROM texts JOIN dates USING (record_id)
