SELECT carrier, consignee_name, consignee, shipper, count(*) AS records
FROM (
    SELECT nullif(nullif(COLUMNS(['carrier', 'consignee_name', 'consignee', 'shipper']), ''), 'NA')
    FROM shipment_extracts
)
GROUP BY ALL
