-- uses: typed_shipments
SELECT row_number() OVER (ORDER BY y_depart DESC, record_id) AS position,
    record_id, carrier, origin_port, dest_port, atd, ata, unload, y_depart
FROM typed_shipments
WHERE y_depart IS NOT NULL
QUALIFY position BETWEEN 101 AND 200
