-- uses: clean_shipments
SELECT origin_port, holiday, count(*) AS n, avg((atd > etd)::INT) AS late_share, avg(atd - etd) AS mean_departure_delay,
    avg(atd - actual_receipt) FILTER (atd - actual_receipt BETWEEN 1 AND 29) AS mean_poo
FROM clean_shipments
WHERE COLUMNS(['origin_port', 'etd', 'atd']) IS NOT NULL
GROUP BY ALL
