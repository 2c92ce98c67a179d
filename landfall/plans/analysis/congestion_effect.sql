-- uses: clean_shipments
SELECT dest_port, floor(10 * cap + 1e-9)::INT AS band, count(*) AS n, avg(ata - eta) AS mean_arrival_delay,
    avg(unload - ata) AS mean_pod, avg((ata > eta)::INT) AS late_share
FROM clean_shipments
WHERE COLUMNS(['cap', 'eta', 'ata', 'unload']) IS NOT NULL
GROUP BY ALL
