-- uses: extract_values
SELECT batch, field, value, count(*) AS records
FROM extract_values
WHERE field IN ('carrier', 'origin_port', 'origin_country', 'dest_port', 'dest_country', 'equipment_number')
GROUP BY ALL
