-- uses: split_lines
SELECT file_id, line_no, batch, regexp_replace(file_name, '\.csv$', '') AS customer,
    f[1] AS po_line_uploaded, f[2] AS poh_client_date, f[3] AS poh_upload_date, f[4] AS book_date,
    f[5] AS receipt_date, f[6] AS consolidation_date, f[7] AS etd, f[8] AS eta, f[9] AS atd, f[10] AS ata,
    f[11] AS consignee, f[12] AS po_number, f[13] AS origin_service, f[14] AS dest_service, f[15] AS consignee_name,
    f[16] AS carrier, f[17] AS vocc_carrier, f[18] AS carrier_scac, f[19] AS cbl_number, f[20] AS booking_number,
    f[21] AS shipper, f[22] AS supplier, f[23] AS buyer, f[24] AS seller, f[25] AS origin_port,
    f[26] AS origin_country, f[27] AS dest_port, f[28] AS dest_country, f[29] AS actual_measurement,
    f[30] AS earliest_receipt, f[31] AS expected_receipt, f[32] AS latest_receipt, f[33] AS actual_receipt,
    f[34] AS empty_dispatch, f[35] AS gate_in, f[36] AS loaded_on_vessel, f[37] AS consolidation_date_2,
    f[38] AS unload, f[39] AS gate_out, f[40] AS empty_return, f[41] AS equipment_number, f[42] AS confirmation_date
FROM split_lines
WHERE line_no > 1 AND well_formed AND len(f) = 42
