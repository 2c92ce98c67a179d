-- uses: typed_shipments
SELECT carrier, dest_port, ata, count(*) AS records, count(DISTINCT equipment_number) AS containers,
    avg(y_depart) AS mean_days, stddev_samp(y_depart) AS std_days
FROM typed_shipments
WHERE COLUMNS(['carrier', 'dest_port', 'ata']) IS NOT NULL
GROUP BY ALL
