-- uses: typed_shipments
SELECT carrier, origin_port, dest_port, leg, count(*) AS n, avg(days) AS mean_days, stddev_samp(days) AS std_days
FROM (
    SELECT carrier, origin_port, dest_port, actual_receipt - book_date AS to_receipt, atd - actual_receipt AS poo,
        ata - atd AS route, unload - ata AS pod, unload - book_date AS total
    FROM typed_shipments
    WHERE carrier || origin_port || dest_port IS NOT NULL AND to_receipt >= 0 AND poo >= 0 AND route >= 0 AND pod >= 0
) UNPIVOT (days FOR leg IN (to_receipt, poo, route, pod, total))
GROUP BY ALL
