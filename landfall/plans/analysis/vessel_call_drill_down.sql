-- uses: typed_shipments, vessel_call_spread
WITH busiest AS (
    SELECT *
    FROM vessel_call_spread
    QUALIFY row_number() OVER (PARTITION BY dest_port ORDER BY records DESC, ata, carrier) = 1
)
SELECT record_id, carrier, dest_port, ata, equipment_number, atd, unload, (unload - ata)::INT AS pod
FROM typed_shipments JOIN busiest USING (carrier, dest_port, ata)
