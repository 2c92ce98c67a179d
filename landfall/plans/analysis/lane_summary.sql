-- uses: typed_shipments
SELECT carrier, origin_port, dest_port, count(*) AS records, avg(y_depart) AS mean, stddev_samp(y_depart) AS std,
    median(y_depart) AS median, count(*) FILTER (y_depart IS DISTINCT FROM 0) AS nonzero
FROM typed_shipments
WHERE carrier || origin_port || dest_port IS NOT NULL
GROUP BY ALL
